"""WARC archives of crawled pages, and a globally sorted index of their captures."""

from weekone.llm.warc.archives import fetch_payloads, read_captures, write_archives
from weekone.llm.warc.index import capture_histories

__all__ = ["capture_histories", "fetch_payloads", "read_captures", "write_archives"]
