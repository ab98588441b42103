"""Brute-force reference implementations of the text operators, favoring clarity over speed."""

import re
import string
from collections import Counter, defaultdict
from collections.abc import Callable
from functools import cache
from itertools import combinations
from math import exp, hypot, log, log10
from random import Random

import numpy as np
import regex
import tiktoken
import zstandard

from weekone.llm.decontamination.templates import COMMON_WORDS, NUMBER_WORDS, UNIT_WORDS
from weekone.llm.inputs import load_default_vocabulary
from weekone.llm.pitman_yor import Model, Process
from weekone.llm.toxicity import Training
from weekone.llm.toxicity.identities import IdentityTermSwapper

WHITE_SPACE = " \t\n\v\f\r"
END = " "

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_case_words(text: str | None) -> list[str]:
    return words((text or "").translate(_LOWER_CASE))


def sliding_windows(items: list, width: int) -> list[tuple]:
    return list(zip(*(items[offset:] for offset in range(width))))


def shingles(text: str | None, width: int) -> set[tuple]:
    tokens = lower_case_words(text)
    return set(sliding_windows(tokens, min(width, len(tokens))))


def similar_pairs(
    texts: dict[int, str | None], width: int, threshold_pct: int
) -> list[tuple]:
    """Return (ID, ID, intersection size, union size) for pairs meeting the Jaccard threshold."""
    shingle_sets = {
        doc_id: shingles(text, width) for doc_id, text in sorted(texts.items())
    }
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(shingle_sets, 2)
    )
    pair_stats = (
        (a, b, overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        for a, b, overlap in overlaps
    )
    return [
        pair
        for pair in pair_stats
        if pair[2] and 100 * pair[2] >= threshold_pct * pair[3]
    ]


def near_duplicate_groups(
    texts: dict[int, str | None], width: int, threshold_pct: int = 80
) -> list[tuple]:
    """Return (ID, shingle count, connected component ID, keep flag) for each document."""
    components = {doc_id: {doc_id} for doc_id in texts}
    for left_id, right_id, *_ in similar_pairs(texts, width, threshold_pct):
        if left_id not in components[right_id]:
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    shingle_counts = {
        doc_id: len(shingles(text, width)) for doc_id, text in texts.items()
    }
    return [
        (i, shingle_counts[i], min(components[i]), i == min(components[i]))
        for i in texts
    ]


def without_boilerplate(rows: list[tuple], min_sites: int) -> list[tuple]:
    """Remove boilerplate from (ID, site, text) rows and append the number of lines removed."""
    sites_by_line = defaultdict(set)
    for _, site, text in rows:
        for line in (text or "").split("\n"):
            if site is not None and words(line):
                sites_by_line[line.strip(WHITE_SPACE)].add(site)
    cleaned_rows = []
    for doc_id, site, text in rows:
        lines = (text or "").split("\n")
        content_lines = [
            line
            for line in lines
            if len(sites_by_line[line.strip(WHITE_SPACE)]) < min_sites
        ]
        cleaned_rows.append(
            (
                doc_id,
                site,
                text and "\n".join(content_lines),
                len(lines) - len(content_lines),
            )
        )
    return cleaned_rows


def compute_base_metrics(text: str | None) -> tuple:
    """Count words, word characters, symbols, duplicate lines and repeated words; flag failures."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_counts = Counter(sliding_windows(tokens, 8))
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(sliding_windows(tokens, 8))
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 20 or 100 * len(repeated_positions) > 30 * len(tokens),
    )


def evaluate_compression_bands(text: str | None, bands: tuple) -> tuple:
    """Return the total, repetitive and incompressible chunk counts, plus a keep flag."""

    def compare_to_band(chunk: str) -> int:
        lengths, *limits = zip(*bands)
        min_ratio, max_ratio = (
            np.interp(log(len(chunk)), np.log(lengths), bounds) for bounds in limits
        )
        ratio = len(zstandard.compress(chunk.encode(), 3)) / len(chunk.encode())
        return -1 if ratio < min_ratio else int(ratio > max_ratio)

    chunk_ends = range(1024, len(text) + 1024, 1024) if len(text or "") >= 1024 else []
    chunk_counts = Counter(compare_to_band(text[:end][-1024:]) for end in chunk_ends)
    is_valid = not compute_base_metrics(text)[-1] and compare_to_band(text) == 0
    return (
        len(chunk_ends),
        chunk_counts[-1],
        chunk_counts[1],
        is_valid and 100 * chunk_counts[0] >= 70 * len(chunk_ends),
    )


def unigram_scores(
    texts: list[str | None], train_texts: list[str | None]
) -> list[tuple]:
    """Return total, in-vocabulary and training token counts and the add-half score per text."""
    counts = Counter(
        token for text in train_texts for token in [*lower_case_words(text), END]
    )
    denominator = counts.total() + 0.5 * (len(counts) + 1)
    rows = []
    for text in texts:
        frequencies = [counts[token] for token in [*lower_case_words(text), END]]
        score = sum(log10((count + 0.5) / denominator) for count in frequencies)
        rows.append(
            (len(frequencies), sum(map(bool, frequencies)), counts.total(), score)
        )
    return rows


@cache
def library_encoding() -> tiktoken.Encoding:
    vocabulary = load_default_vocabulary()
    ranks = vocabulary.ranks()
    return tiktoken.Encoding(
        "plain", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )


def runs(
    items: list, min_words: int = 6, min_repeats: int = 4
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for each run by checking every period at every position."""
    symbol_ids = {item: index for index, item in enumerate(items)}
    symbols = np.array([symbol_ids[item] for item in items])
    periods = {}
    for period in range(1, len(items) // min_repeats + 1):
        is_repeat = symbols[period:] == symbols[:-period]
        spans = np.flatnonzero(np.diff(is_repeat, prepend=False, append=False)).reshape(
            -1, 2
        )
        for start, end in spans.tolist():
            if end - start + period >= max(min_words, min_repeats * period):
                periods.setdefault((start, end - start + period), period)
    detected_runs = [
        (start, length, period) for (start, length), period in periods.items()
    ]
    return sorted(detected_runs, key=lambda run: (run[0], run[2]))


def collapsed(tokens: list[str], detected_runs: list[tuple[int, int, int]]) -> str:
    dropped_positions = {
        start + n
        for start, length, period in detected_runs
        for n in range(period, length)
    }
    return " ".join(
        token for pos, token in enumerate(tokens) if pos not in dropped_positions
    )


def phrase_counts(rows: list[tuple], max_words: int = 4) -> Counter:
    """Count word n-grams per language in (language, text) rows."""
    counts = Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in map(
            lower_case_words, re.split(r"[.,;:!?\x0A-\x0D]", text or "")
        ):
            counts[lang, ()] += len(segment)
            for width in range(1, max_words + 1):
                counts.update(
                    (lang, phrase) for phrase in sliding_windows(segment, width)
                )
    return counts


def collocations(rows: list[tuple], min_count: int, top_k: int | None) -> list[tuple]:
    """Return (language, rank, phrase, count, left count, right count, total words, score) rows."""
    counts = phrase_counts(rows)
    phrases_by_lang = defaultdict(list)
    candidates = {
        key: n for key, n in counts.items() if len(key[1]) > 1 and n >= min_count
    }
    for (lang, phrase), count in candidates.items():
        if not any(
            other_phrase != phrase
            and phrase in sliding_windows(other_phrase, len(phrase))
            and 100 * n >= 80 * count
            for (other_lang, other_phrase), n in candidates.items()
            if other_lang == lang
        ):
            splits = [(phrase[:k], phrase[k:]) for k in range(1, len(phrase))]
            split_counts = [
                (counts[lang, left], counts[lang, right]) for left, right in splits
            ]
            scores = [2_000_000 * count // sum(pair) for pair in split_counts]
            weakest_split = (
                *split_counts[scores.index(min(scores))],
                counts[lang, ()],
                min(scores),
            )
            phrases_by_lang[lang].append((" ".join(phrase), count, *weakest_split))
    for phrases in phrases_by_lang.values():
        phrases.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
    return [
        (lang, rank, *row)
        for lang in phrases_by_lang
        for rank, row in enumerate(phrases_by_lang[lang][:top_k], 1)
    ]


class Restaurant:
    """Chinese restaurant process with explicit table sizes and a parent or uniform base measure."""

    def __init__(self, process: Process, parent: "Restaurant | float", rng: Random):
        self.discount = process.discount
        self.strength = process.strength
        self.parent, self.random = parent, rng
        self.sizes = defaultdict(list)
        self.customers = 0
        self.tables = 0

    def chance(self, token: str) -> float:
        discounted_count = sum(self.sizes[token]) - self.discount * len(
            self.sizes[token]
        )
        return (discounted_count + self.new_table(token)) / (
            self.strength + self.customers
        )

    def new_table(self, token: str) -> float:
        base_prob = (
            self.parent.chance(token)
            if isinstance(self.parent, Restaurant)
            else self.parent
        )
        return (self.strength + self.discount * self.tables) * base_prob

    def seat(self, token: str) -> None:
        sizes = self.sizes[token]
        weights = [*(size - self.discount for size in sizes), self.new_table(token)]
        [table] = self.random.choices(range(len(weights)), weights)
        if table == len(sizes):
            sizes.append(0)
            self.tables += 1
            if isinstance(self.parent, Restaurant):
                self.parent.seat(token)
        sizes[table] += 1
        self.customers += 1

    def unseat(self, token: str) -> None:
        sizes = self.sizes[token]
        [table] = self.random.choices(range(len(sizes)), sizes)
        sizes[table] -= 1
        self.customers -= 1
        if not sizes[table]:
            del sizes[table]
            self.tables -= 1
            if isinstance(self.parent, Restaurant):
                self.parent.unseat(token)


def pitman_yor_scores(
    texts: list[str], train_texts: list[str], model: Model, sweeps: int
) -> list:
    """Return log10 probability per text, averaging predictions over the last half of the sweeps."""

    def get_bigrams(text: str) -> list[tuple]:
        return sliding_windows([END, *lower_case_words(text), END], 2)

    train_bigrams = [bigram for text in train_texts for bigram in get_bigrams(text)]
    rng = Random(0)
    parent = Restaurant(
        model.parent, 1 / (len({token for _, token in train_bigrams}) + 1), rng
    )
    contexts = defaultdict(lambda: Restaurant(model.contexts, parent, rng))
    prob_samples = {bigram: [] for text in texts for bigram in get_bigrams(text)}
    for sweep in range(sweeps):
        for context, token in train_bigrams:
            if sweep:
                contexts[context].unseat(token)
            contexts[context].seat(token)
        for (context, token), samples in prob_samples.items():
            samples.append(contexts[context].chance(token))
    log_probs = {
        bigram: log10(np.mean(samples[sweeps // 2 :]))
        for bigram, samples in prob_samples.items()
    }
    return [sum(map(log_probs.get, get_bigrams(text))) for text in texts]


def toxicity_features(text: str) -> dict[str, float]:
    """Return word and prefix feature values for ASCII text. Prefix names end in a hyphen."""
    unique_words = set(re.findall("[a-z0-9]+", text.lower()))
    prefixes = [
        f"{word[:size]}-"
        for word in unique_words
        for size in range(4, 11)
        if size <= len(word)
    ]
    return {
        name: n / hypot(1, (n - 1) / 8)
        for name, n in Counter([*unique_words, *prefixes]).items()
    }


def compute_toxicity_score(
    features: dict[str, float], weights: dict[str, float]
) -> float:
    return sum(weight * features.get(name, 0) for name, weight in weights.items())


def toxicity_objective(
    examples: list[tuple], config: Training
) -> tuple[list[str], Callable]:
    """Return the selected features and ``objective(weights, bias)`` for (text, label) examples."""
    rows = [(toxicity_features(text), is_toxic) for text, is_toxic in examples]
    toxic_rate = np.mean([row[1] for row in rows])
    counts = (Counter(), Counter())
    penalties = {}
    for features, label in rows:
        counts[label].update(features)
    for name, label in counts[1].items():
        total = label + counts[0][name]
        class_stats = (label, toxic_rate), (counts[0][name], 1 - toxic_rate)
        g_statistic = sum(
            2 * observed * log(observed / total / prior)
            for observed, prior in class_stats
            if observed
        )
        if label > toxic_rate * total and g_statistic >= config.min_evidence:
            penalties[name] = 1 + (config.chance_evidence / g_statistic) ** 4
    swapper = IdentityTermSwapper(config.identity_terms)
    text_pairs = [pair for text, _ in examples for pair in swapper.pairs(text)]
    feature_pairs = [[*map(toxicity_features, pair)] for pair in text_pairs]

    def objective(weights: dict[str, float], bias: float) -> float:
        hazards = [
            (bias + compute_toxicity_score(features, weights), is_toxic)
            for features, is_toxic in rows
        ]
        loss = sum(
            -log(1 - exp(-hazard)) if is_toxic else hazard
            for hazard, is_toxic in hazards
        )
        pairing_loss = sum(
            (
                compute_toxicity_score(left, weights)
                - compute_toxicity_score(right, weights)
            )
            ** 2
            for left, right in feature_pairs
        )
        return (
            loss
            + config.pairing * pairing_loss / 2
            + compute_toxicity_score(penalties, weights)
        )

    return list(penalties), objective


def template_tokens(text: str, verbatim: bool) -> list[tuple]:
    """Return (shape, slot value or None, whether it is definitely a slot) for each token."""
    tokens, end, units = [], 0, UNIT_WORDS.split()
    for match in regex.finditer(r"\p{Han}|(?:(?!\p{Han})[\p{L}\p{M}\p{N}])+", text):
        word = match[0].lower()
        gap = text[end : match.start()]
        end = match.end()
        if verbatim:
            shape = word
        elif word[0] in string.digits or word in NUMBER_WORDS.split():
            shape = "NUMBER"
        elif word in units or word.removesuffix("s") in units:
            shape = "UNIT"
            word = word if word in units else word[:-1]
        else:
            shape = (
                "NAME"
                if word != match[0] and word not in COMMON_WORDS.split()
                else word
            )
        if shape == word:
            tokens.append((shape, None, False))
        elif tokens and tokens[-1][0] == shape and len(gap) == 1:
            tokens[-1] = shape, tuple(sorted([*tokens[-1][1], word])), True
        else:
            starts_sentence = not tokens or re.search("[.!?:\n]", gap)
            tokens.append((shape, (word,), not (shape == "NAME" and starts_sentence)))
    return tokens


def leaks(texts: list[str], items: list[str]) -> set[tuple[int, int, bool]]:
    """Return (text index, item index, variant flag) per leak, checking every item and offset."""
    matches = set()
    for verbatim in (True, False):
        documents = [template_tokens(text, verbatim) for text in texts]
        tokenized_items = [template_tokens(item, verbatim) for item in items]
        shapes = [tuple(token[0] for token in tokens) for tokens in tokenized_items]
        ngram_counts = Counter(
            ngram
            for shape in set(shapes)
            for ngram in sliding_windows(shape, min(8, len(shape)))
        )
        seen = set()
        for item_index, (item, shape) in enumerate(zip(tokenized_items, shapes)):
            values = [token[1] for token in item]
            signature = shape, tuple(map(values.index, values))
            can_vary = (
                len(item) >= 5 and values.count(None) >= 3 and any(t[2] for t in item)
            )
            if item and (verbatim or (can_vary and signature not in seen)):
                seen.add(signature)
                leak_flags = (
                    _contains_leak(document, item, ngram_counts, verbatim)
                    for document in documents
                )
                matches |= {
                    (text_index, item_index, not verbatim)
                    for text_index, has_leak in enumerate(leak_flags)
                    if has_leak
                }
    return matches


def _contains_leak(
    document: list[tuple], item: list[tuple], ngram_counts: Counter, verbatim: bool
) -> bool:
    width = min(8, len(item))
    item_ngrams, doc_ngrams = (
        sliding_windows([token[0] for token in tokens], width)
        for tokens in (item, document)
    )
    if set(item_ngrams).isdisjoint(doc_ngrams) or len(document) > len(item) < 3:
        return False

    def get_coverage(starts) -> set[int]:
        return {start + offset for start in starts for offset in range(width)}

    starts = range(len(item_ngrams))
    min_frequency = min(map(ngram_counts.get, item_ngrams))
    distinctive_positions = get_coverage(starts) - get_coverage(
        start for start in starts if ngram_counts[item_ngrams[start]] > 4
    )
    candidate_starts = [
        p
        for p in starts
        if (
            get_coverage([p]) & distinctive_positions
            if distinctive_positions
            else ngram_counts[item_ngrams[p]] == min_frequency
        )
    ]
    for shift in range(-len(item_ngrams), len(doc_ngrams)):
        matched_starts = [
            p
            for p in candidate_starts
            if p + shift >= 0 and doc_ngrams[p + shift :][:1] == [item_ngrams[p]]
        ]
        has_min_coverage = len(
            get_coverage(matched_starts) & distinctive_positions
        ) >= min(13, 0.8 * len(distinctive_positions))
        is_match = (
            has_min_coverage
            if distinctive_positions
            else matched_starts == candidate_starts
        )
        token_pairs = [
            (item[pos], document[pos + shift]) for pos in get_coverage(matched_starts)
        ]
        bindings = {
            (item_token[1], doc_token[1])
            for item_token, doc_token in token_pairs
            if item_token[1]
        }
        is_variant = (
            any(
                item_token[2] and item_token[1] != doc_token[1]
                for item_token, doc_token in token_pairs
            )
            and sum(item_token[1] is None for item_token, _ in token_pairs) >= 3
            and min(len(set(values)) for values in zip(*bindings))
            >= 0.8 * len(bindings)
        )
        if is_match and (verbatim or is_variant):
            return True
    return False
