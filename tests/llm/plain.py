"""Simple, unoptimized reference implementations of the operators, used to compute expected results."""

import hashlib
import math
import operator
import re
from collections import Counter, defaultdict
from collections.abc import Callable
from itertools import accumulate
from types import SimpleNamespace

import xxhash


def nulls_last(doc_id: int | None) -> tuple[bool, int]:
    return doc_id is None, doc_id or 0


def lowercase_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def exact_dedup_results(rows: list[tuple]) -> Counter:
    """Return (doc_id, keep_id, group_size, kept, digest) for each row."""
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(
            (doc_id, len(text or ""))
        )
    results = Counter()
    for content, members in groups.items():
        ids = [
            doc_id
            for doc_id, _ in sorted(
                members, key=lambda member: (-member[1], nulls_last(member[0]))
            )
        ]
        results.update(
            (doc_id, ids[0], len(ids), rank == 0, sha256(content))
            for rank, doc_id in enumerate(ids)
        )
    return results


def simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        f"{xxhash.xxh64(' '.join(shingle).encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def hamming_components(fingerprints: set[int], max_distance: int) -> list[set[int]]:
    components = []
    for fingerprint in fingerprints:
        adjacent = [
            group
            for group in components
            if any((fingerprint ^ other).bit_count() <= max_distance for other in group)
        ]
        components = [group for group in components if group not in adjacent] + [
            {fingerprint}.union(*adjacent)
        ]
    return components


def near_duplicate_groups(rows: list[tuple]) -> Counter:
    """Return (doc_id, unsigned fingerprint, component_id) for each row."""
    doc_fingerprints = [(doc_id, simhash(text)) for doc_id, text, *_ in rows]
    results = Counter()
    for component in hamming_components(
        {fingerprint for _, fingerprint in doc_fingerprints}, 2
    ):
        members = [member for member in doc_fingerprints if member[1] in component]
        results.update(
            (*member, min((doc_id for doc_id, _ in members), key=nulls_last))
            for member in members
        )
    return results


def contamination(rows: list[tuple], benchmark_items: list[tuple]) -> list[tuple]:
    """Return (doc_id, word count, matched word positions, matched item ids) for each row."""

    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(
            re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))
        )

    ngram_index = defaultdict(set)
    for item_id, text in benchmark_items:
        if words := tokenize(text):
            for i in range(max(len(words) - 9, 1)):
                ngram_index[words[i : i + 10]].add(item_id)
    results = []
    for doc_id, text, *_ in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for n in set(map(len, ngram_index)):
            for i in range(len(words) - n + 1):
                if words[i : i + n] in ngram_index:
                    matched_positions.update(range(i, i + n))
                    matched_item_ids |= ngram_index[words[i : i + n]]
        results.append(
            (
                doc_id,
                len(words),
                frozenset(matched_positions),
                frozenset(matched_item_ids - {None}),
            )
        )
    return results


def _find_spans(text: str | None, detectors: dict) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "", re.ASCII)
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    detectors = {
        "assign": (assignment_pattern, lambda match: len(match[2]) >= 12),
        "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
        "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 16),
    }
    return _find_spans(text, detectors)


def find_pii(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(match: re.Match) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match[0])]

    def is_card_number(match: re.Match) -> bool:
        digits = extract_digits(match)[::-1]
        return (
            14 <= len(digits) <= 19
            and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2]))
            % 10
            == 0
        )

    detectors = {
        "email": (
            (
                r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
                if "@" in (text or "")
                else "@"
            ),
            bool,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match[0].split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_card_number),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    }
    return _find_spans(text, detectors)


def collocations(
    rows: list[tuple], max_words: int, min_count: int, coverage_percent: int
) -> set[tuple]:
    """Return (lang, phrase, count, left count, right count, score, language word count) for each retained phrase."""
    counts_by_lang = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lowercase_ascii(text)):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            phrases = (
                words[i : i + n]
                for n in range(1, max_words + 1)
                for i in range(len(words) - n + 1)
            )
            counts_by_lang["und" if lang is None else lang].update(phrases)
    results = set()
    for lang, counts in counts_by_lang.items():
        n = sum(count for words, count in counts.items() if len(words) == 1)
        candidates = {
            " ".join(words): words
            for words, freq in counts.items()
            if len(words) > 1 and freq >= min_count
        }
        for phrase, words in candidates.items():
            containing_ngrams = (
                ngram
                for other, ngram in candidates.items()
                if ngram != words and f" {phrase} " in f" {other} "
            )
            if not any(
                100 * counts[ngram] >= coverage_percent * counts[words]
                for ngram in containing_ngrams
            ):
                split_counts = [
                    (counts[words[:k]], counts[words[k:]]) for k in range(1, len(words))
                ]
                splits = [
                    (left, right, 1_000_000 * counts[words] ** 2 // (left * right))
                    for left, right in split_counts
                ]
                results.add(
                    (
                        lang,
                        phrase,
                        counts[words],
                        *min(splits, key=lambda split: split[2]),
                        n,
                    )
                )
    return results


def hard_negatives(rows: list[tuple], anchor_ids: set[int]) -> Counter:
    """Mine (anchor, positive, rank, negative, positive score, negative score) tuples from (id, vector, label) rows."""
    valid_rows = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (label, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    results = Counter()
    for i, (anchor_id, anchor, anchor_label) in enumerate(valid_rows):
        if anchor_id in anchor_ids:
            candidates = valid_rows[:i] + valid_rows[i + 1 :]
            scored = [
                (sum(map(operator.mul, anchor, vector)), vec_id, label)
                for vec_id, vector, label in candidates
            ]
            scored.sort(key=lambda row: (-row[0], nulls_last(row[1])))
            for positive_score, positive_id, _ in [
                row for row in scored if row[2] == anchor_label
            ][:5]:
                negatives = [
                    row
                    for row in scored
                    if row[2] != anchor_label
                    and 30 * positive_score <= 100 * row[0] <= 90 * positive_score
                ]
                for rank, (negative_score, negative_id, _) in enumerate(
                    negatives[:10], start=1
                ):
                    results[
                        anchor_id,
                        positive_id,
                        rank,
                        negative_id,
                        positive_score,
                        negative_score,
                    ] += 1
    return results


def spark_xxhash64(*values: int | str | None) -> int:
    """Compute Spark's `xxhash64` of longs and strings as an unsigned integer."""
    seed = 42
    for value in values:
        if value is not None:
            data = (
                value.encode()
                if isinstance(value, str)
                else (value % 2**64).to_bytes(8, "little")
            )
            seed = xxhash.xxh64_intdigest(data, seed)
    return seed


def signed(word: int) -> int:
    return word - (word >> 63 << 64)


def allocate_token_budgets(
    available_tokens: dict[tuple, int],
    get_weight: Callable[[tuple], float],
    budget: float,
    node: tuple = (),
) -> dict:
    """Allocate tokens to leaves by weighted water-filling, redistributing until no child exceeds its capacity."""
    if node in available_tokens:
        return {node: budget}
    capacity, allocations = Counter(), {}
    for leaf, n_tokens in available_tokens.items():
        if leaf[: len(node)] == node:
            capacity[leaf[: len(node) + 1]] += n_tokens
    while pending := capacity.keys() - allocations.keys():
        tokens_per_weight = (budget - sum(allocations.values())) / sum(
            map(get_weight, pending)
        )
        capped = {
            child: capacity[child]
            for child in pending
            if capacity[child] < tokens_per_weight * get_weight(child)
        }
        allocations |= capped or {
            child: tokens_per_weight * get_weight(child) for child in pending
        }
    return dict(
        item
        for child, child_budget in allocations.items()
        for item in allocate_token_budgets(
            available_tokens, get_weight, child_budget, child
        ).items()
    )


def kd_shards(rows: list[tuple], n_shards: int) -> Counter:
    """Return (doc_id, shard) for (doc_id, text, features) rows, sorting each k-d tree node on its widest dimension."""
    min_features = {
        text: list(map(min, zip(*(row[2] for row in rows if row[1] == text))))
        for _, text, _ in rows
    }
    bounds = [(min(axis), max(axis)) for axis in zip(*min_features.values())]
    points, seen = [], Counter()
    for doc_id, text, _ in rows:
        grid = [
            math.floor((x - low) / (high - low) * 32766)
            for x, (low, high) in zip(min_features[text], bounds)
        ]
        tiebreaker = (
            spark_xxhash64(text) >> 40,
            (spark_xxhash64(doc_id, spark_xxhash64(text)) >> 40) + seen[doc_id, text],
        )
        points.append(
            SimpleNamespace(
                doc_id=doc_id,
                text=text,
                size=len(text.encode()) + 16,
                grid=grid,
                order=tiebreaker,
            )
        )
        seen[doc_id, text] += 1
    max_size = max(point.size for point in points)

    def split(node_points: list, low: float, high: float) -> Counter:
        first, middle, end = map(math.ceil, (low, (low + high) / 2, high))
        if end - first <= 1:
            return Counter((point.doc_id, first) for point in node_points)
        widths = [
            max(axis) - min(axis)
            for axis in zip(*(point.grid for point in node_points))
        ]
        node_points = sorted(
            node_points,
            key=lambda point: (point.grid[widths.index(max(widths))], point.order),
        )
        offsets = [0, *accumulate(point.size for point in node_points)]
        target_size = offsets[-1] * (middle - first) / (end - first)
        median = next(
            i for i in range(len(node_points)) if offsets[i + 1] >= target_size
        )
        duplicate_indices = [
            i
            for i, point in enumerate(node_points)
            if point.text == node_points[median].text
        ]
        pivot_indices = (
            duplicate_indices
            if len(duplicate_indices) * node_points[median].size <= max_size
            else [median]
        )
        split_index = min(
            (pivot_indices[-1] + 1, pivot_indices[0]),
            key=lambda i: abs(offsets[i] - target_size),
        )
        return split(node_points[:split_index], low, (low + high) / 2) + split(
            node_points[split_index:], (low + high) / 2, high
        )

    return split(points, 0, n_shards)
