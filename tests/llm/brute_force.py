"""Brute-force reference implementations used to verify the operators."""

import re
from collections import Counter
from itertools import combinations, groupby

import xxhash

_WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def quality_counts(text: str | None) -> dict[str, int]:
    words = _WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if _WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def simhash(text: str | None) -> int:
    words = _WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {frozenset(members) for members in component_by_node.values()}


def hamming_components(fingerprints, radius: int) -> set[frozenset]:
    pairs = combinations(set(fingerprints), 2)
    return components(
        fingerprints,
        [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius],
    )


def remove_repeated_spans(docs: list[tuple], span_length: int = 50) -> list[tuple]:
    """Return each document's ID, removed byte ranges and remaining bytes."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    first_doc_by_span = {}
    for doc_id, data in sorted(row for row in encoded_docs if row[0] is not None):
        for start in range(len(data) - span_length + 1):
            first_doc_by_span.setdefault(data[start : start + span_length], doc_id)
    results = []
    for doc_id, data in encoded_docs:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - span_length + 1 if doc_id is not None else 0):
            if first_doc_by_span[data[start : start + span_length]] < doc_id:
                removal_mask[start : start + span_length] = b"\1" * span_length
        removed_ranges = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results.append(
            (
                doc_id,
                removed_ranges,
                bytes(b for b, is_removed in zip(data, removal_mask) if not is_removed),
            )
        )
    return results


def packed_bin_fills(lengths: list[int], capacity: int) -> list[int]:
    """Return bin fill levels after pairing the large items and packing the rest by best fit."""
    by_size = groupby(
        sorted(lengths, reverse=True), lambda length: 3 * length > capacity
    )
    items = {True: [], False: []} | {
        is_large: list(group) for is_large, group in by_size
    }
    fills = []
    while items[True]:
        fills.append(items[True].pop(0))
        if paired_item := next(
            (item for item in items[True] if fills[-1] + item <= capacity), 0
        ):
            items[True].remove(paired_item)
            fills[-1] += paired_item
    for item in items[False]:
        if candidate_fills := [fill for fill in fills if fill + item <= capacity]:
            fills[fills.index(max(candidate_fills))] += item
        else:
            fills.append(item)
    return sorted(fills)
