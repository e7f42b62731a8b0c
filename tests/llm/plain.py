"""Brute-force reference implementations of the corpus reports, independent of the library."""

from __future__ import annotations

import hashlib
import math
import re
import struct
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict

from tokenizers import Tokenizer

from tests.llm.corpus import (
    ALPHANUMERIC_TOKEN_PATTERN,
    WHITESPACE_TOKEN_PATTERN,
    build_ngrams,
    tokenize,
)

URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def assign_fold(row: dict) -> int | None:
    return (
        None if row["doc_id"] is None else zlib.crc32(str(row["doc_id"]).encode()) % 5
    )


def match_url_rule(url: str | None) -> dict:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        rule
        for rule in URL_RULES
        if f".{host}".endswith("." + rule.split("/")[0])
        and path.startswith(rule[rule.index("/") :])
    ]
    return {
        "host": host,
        "path": path,
        "rule": max(matching_rules, key=len, default=None),
    }


def build_shingle_set(text: str | None, size: int) -> frozenset:
    words = tokenize(text)
    return frozenset(build_ngrams(words, min(size, len(words))))


def find_near_duplicates(
    rows: list[dict], shingle_size: int, min_jaccard_pct: int = 80
) -> list[dict]:
    shingle_sets = {
        row["doc_id"]: build_shingle_set(row["text"], shingle_size) for row in rows
    }
    parents = {doc_id: doc_id for doc_id in shingle_sets}
    inverted_index = defaultdict(list)

    def find_root(doc_id):
        while parents[doc_id] != doc_id:
            doc_id = parents[doc_id]
        return doc_id

    for doc_id in shingle_sets.keys() - {None}:
        shingles = shingle_sets[doc_id]
        for other_id, overlap in Counter(
            candidate_id
            for shingle in shingles
            for candidate_id in inverted_index[shingle]
        ).items():
            if 100 * overlap >= min_jaccard_pct * (
                len(shingles) + len(shingle_sets[other_id]) - overlap
            ):
                min_root, max_root = sorted((find_root(doc_id), find_root(other_id)))
                parents[max_root] = min_root
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return [
        {
            "doc_id": i,
            "n_shingles": len(shingle_sets[i]),
            "component_id": find_root(i),
            "kept": find_root(i) == i,
        }
        for i in (row["doc_id"] for row in rows)
    ]


def secrets(text: str | None) -> list[tuple]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        ("assign", m)
        for m in re.finditer(assignment_pattern, text or "", re.I | re.A)
        if len(m[2]) >= 6
    ]
    matches += [
        ("access", m)
        for m in re.finditer("AKIA[A-Z0-9]+", text or "")
        if len(m[0]) >= 20
    ]
    matches += [
        ("hex", m) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


def personal_data(text: str | None) -> list[tuple]:
    def extract_digits(match):
        return [int(character) for character in match if character.isdigit()]

    def is_valid_card(match):
        luhn_products = (
            digit * (1 + index % 2)
            for index, digit in enumerate(extract_digits(match)[::-1])
        )
        return (
            16 <= len(extract_digits(match)) <= 19
            and sum(n // 10 + n % 10 for n in luhn_products) % 10 == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "@", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            ".",
            lambda m: max(map(float, m.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", "", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            "+",
            lambda m: 8 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, required_substring, is_valid) in detectors.items()
        if required_substring in (text or "")
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def build_span_report(row: dict, spans: list[tuple], kinds: str) -> dict:
    counts = {
        f"n_{kind}": sum(span[0] == kind for span in spans) for kind in kinds.split()
    }
    serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
    return {"doc_id": row["doc_id"], **counts, "base_sha256": sha256(serialized_spans)}


def quality(row: dict) -> dict:
    text = row["text"] or ""
    words = re.findall(WHITESPACE_TOKEN_PATTERN, text)
    lines = [
        line for line in text.split("\n") if re.search(WHITESPACE_TOKEN_PATTERN, line)
    ]
    counts = Counter(build_ngrams(words, 3))
    starts = [
        start for start, ngram in enumerate(build_ngrams(words, 3)) if counts[ngram] > 1
    ]
    repeated_positions = {start + offset for start in starts for offset in range(3)}
    return {
        "doc_id": row["doc_id"],
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def licenses(row: dict) -> dict:
    words = tokenize(row["text"], ALPHANUMERIC_TOKEN_PATTERN)
    matches = [
        (start, label)
        for phrase, label in LICENSE_PHRASES.items()
        for start, ngram in enumerate(build_ngrams(words, len(phrase.split())))
        if " ".join(ngram) == phrase
    ]
    return {
        "doc_id": row["doc_id"],
        "n_words": len(words),
        "n_base": len(matches),
        "first_word": min(matches, default=[None])[0],
        "last_word": max(matches, default=[None])[0],
        "base_labels": ",".join(sorted({label for _, label in matches})),
    }


def build_contamination_report(
    rows: list[dict], benchmark_items: list[dict]
) -> list[dict]:
    item_ids_by_ngram = defaultdict(set)
    for item in benchmark_items:
        words = tokenize(item["text"], ALPHANUMERIC_TOKEN_PATTERN)
        for item_ngram in build_ngrams(words, min(10, len(words))):
            item_ids_by_ngram[item_ngram].add(item["item_id"])
    sizes = set(map(len, item_ids_by_ngram))
    report = []
    for row in rows:
        words = tokenize(row["text"], ALPHANUMERIC_TOKEN_PATTERN)
        matched_positions = set()
        matched_ids = set()
        for size in sizes:
            for start, ngram in enumerate(build_ngrams(words, size)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram] - {None}
        report.append(
            {
                "doc_id": row["doc_id"],
                "n_words": len(words),
                "n_hit": len(matched_positions),
                "n_items": len(matched_ids),
                "items_sha256": sha256(",".join(sorted(map(str, matched_ids)))),
                "contaminated": bool(matched_positions),
            }
        )
    return report


def pieces(rows: list[dict], tokenizer_path: object, capacity: int) -> list[dict]:
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    chunks = []
    texts = [row["text"] or "" for row in rows]
    for row, encoding in zip(
        rows, tokenizer.encode_batch(texts, add_special_tokens=False)
    ):
        token_ids = [*encoding.ids, 0]
        for chunk_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            chunk_tokens = token_ids[(start := max(end - capacity, 0)) : end]
            checksum = zlib.crc32(struct.pack(f"<{len(chunk_tokens)}I", *chunk_tokens))
            location = {"doc_id": row["doc_id"], "piece": chunk_index, "start": start}
            chunks.append(
                location | {"length": len(chunk_tokens), "ids_crc32": checksum}
            )
    return chunks


def validate_and_count_sequences(packed_chunks: list[dict], capacity: int) -> int:
    """Assert each sequence is contiguous from offset 0 and within capacity, then count them."""
    sequence_lengths = Counter()
    for chunk in sorted(packed_chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == sequence_lengths[chunk["sequence_id"]]
        sequence_lengths[chunk["sequence_id"]] += chunk["length"]
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


def count_best_fit_bins(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_bin = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(best_bin) if best_bin < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


def compute_word_scores(rows: list[dict], training_rows: list[dict]) -> list[dict]:
    counts = Counter(
        token for row in training_rows for token in (*tokenize(row["text"]), None)
    )
    denominator = counts.total() + 0.5 * (len(counts) + 1)
    return [
        {
            "doc_id": row["doc_id"],
            "n_tokens": len(tokens := [*tokenize(row["text"]), None]),
            "n_known": sum(token in counts for token in tokens),
            "base_score": math.fsum(
                math.log10((counts[token] + 0.5) / denominator) for token in tokens
            ),
        }
        for row in rows
    ]
