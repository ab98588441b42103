"""Tests for caching across tasks in a reused Python worker."""

import weakref

from weekone.llm.common.workers import get_or_build_cached, task_of


class SelfReferencingCache:
    """Holds a reference cycle, like a codec, so reference counting alone cannot free it."""

    def __init__(self):
        self.itself = self


def test_cached_value_is_reused_within_step_and_freed_before_next_step():
    with task_of("encoding"):
        cached_ref = weakref.ref(get_or_build_cached("cache", SelfReferencingCache))
    with task_of("encoding"):
        assert get_or_build_cached("cache", SelfReferencingCache) is cached_ref()
    with task_of("sketching"):
        assert cached_ref() is None
