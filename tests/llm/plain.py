"""Naive, non-distributed reference implementations used to check the operators' results."""

import re
from collections import Counter
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_base_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(tokens) < 20
        or 100 * len(repeated_positions) > 30 * len(tokens),
    }


def find_base_secrets(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", re.compile(assignment_pattern, re.IGNORECASE | re.ASCII), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def build_shingles(text, shingle_size):
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(tokens) - shingle_size + 1, 1) if tokens else 0)
    return {" ".join(tokens[start : start + shingle_size]) for start in starts}


def find_duplicate_groups(texts, shingle_size):
    """Map each id to the lowest id in its connected component, using all-pairs Jaccard similarity."""
    shingle_sets = {
        doc_id: build_shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    group_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for (id_a, shingles_a), (id_b, shingles_b) in combinations(shingle_sets.items(), 2):
        sizes = len(shingles_a), len(shingles_b)
        if (
            group_ids[id_a] == group_ids[id_b]
            or not shingles_a
            or 5 * min(sizes) < 4 * max(sizes)
        ):
            continue
        intersection_size = len(shingles_a & shingles_b)
        if 5 * intersection_size >= 4 * (sum(sizes) - intersection_size):
            low, high = sorted((group_ids[id_a], group_ids[id_b]))
            group_ids = {
                doc_id: low if group_id == high else group_id
                for doc_id, group_id in group_ids.items()
            }
    return group_ids


def find_exact_neighbours(vectors, query_ids, k):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    neighbours = {}
    for query_id in query_ids:
        ranked = ids[np.lexsort((ids, -(matrix * vectors[query_id]).sum(axis=1)))]
        neighbours[query_id] = ranked[ranked != query_id][:k].tolist()
    return neighbours


def load_reference_encoder(path):
    """Return a function that tokenizes a whole text and appends the end-of-text token id."""
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
