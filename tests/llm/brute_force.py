"""Brute-force reference implementations of the corpus operators in pure Python."""

import hashlib
import re
from collections import defaultdict
from itertools import combinations


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_space(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(words: list[str], size: int) -> list[tuple]:
    return (
        [tuple(words[start : start + size]) for start in range(len(words) - size + 1)]
        if size
        else []
    )


def contamination(
    texts: dict, items: list[tuple], ngram_size: int = 13
) -> dict[int, tuple]:
    """Return each document's word count, matched word count, sorted benchmark item IDs and contamination flag."""

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))

    item_ids_by_ngram, report = defaultdict(set), {}
    for item_id, text in items:
        for ngram in ngrams(tokenize(text), min(ngram_size, len(tokenize(text)))):
            item_ids_by_ngram[ngram].add(item_id)
    sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in texts.items():
        words = tokenize(text)
        hit_positions = set()
        matched_item_ids = set()
        for size in sizes:
            for start, ngram in enumerate(ngrams(words, size)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids_by_ngram[ngram] - {None}
        report[doc_id] = (
            len(words),
            len(hit_positions),
            sorted(matched_item_ids),
            bool(hit_positions) and 20 * len(hit_positions) >= len(words),
        )
    return report


def remove_repeated_ngrams(texts: dict, ngram_size: int) -> dict[int, tuple]:
    """Remove previously seen n-grams and return each document's word count, removed word count and cleaned text."""
    seen, cleaned = set(), {}
    for doc_id in sorted(texts):
        words, removed_positions = split_on_space(texts[doc_id]), set()
        for start, ngram in enumerate(ngrams(words, ngram_size)):
            if ngram in seen:
                removed_positions.update(range(start, start + ngram_size))
            seen.add(ngram)
        cleaned[doc_id] = (
            len(words),
            len(removed_positions),
            " ".join(
                word for i, word in enumerate(words) if i not in removed_positions
            ),
        )
    return cleaned


def shingles(text: str | None) -> set[tuple]:
    words = split_on_space(lower_ascii(text))
    return set(ngrams(words, min(5, len(words))))


def components(nodes, edges) -> dict[int, int]:
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def near_duplicates(texts: dict, threshold_pct: int) -> dict[int, tuple]:
    """Cluster documents by pairwise Jaccard similarity.

    Return each document's shingle count, its component ID (the smallest document ID in its connected component)
    and whether that ID is its own.
    """
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}

    def is_similar(left: set, right: set) -> bool:
        if not left or 100 * min(len(left), len(right)) < threshold_pct * max(
            len(left), len(right)
        ):
            return False
        overlap = len(left & right)
        return 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap)

    component_ids = components(
        shingle_sets,
        (
            pair
            for pair in combinations(shingle_sets, 2)
            if is_similar(shingle_sets[pair[0]], shingle_sets[pair[1]])
        ),
    )
    return {
        doc_id: (len(shingle_sets[doc_id]), component_id, component_id == doc_id)
        for doc_id, component_id in component_ids.items()
    }


def find_pii_spans(text: str | None) -> list[tuple]:
    """Return (type, start, end) for every email address, IPv4 address, card number and international phone number."""

    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(value):
        return (
            sum(
                (2 * digit % 9 or digit) if i % 2 else digit
                for i, digit in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])
