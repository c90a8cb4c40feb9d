"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np

from tests.llm.corpus import split


def lower_ascii(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def word_ngrams(words, n):
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


def duplicate_ngram_positions(texts, n):
    """Return each text's word positions covered by n-grams that repeat anywhere in ``texts``."""
    ngrams_per_text = [word_ngrams(split(text), n) for text in texts]
    counts = Counter(ngram for ngrams in ngrams_per_text for ngram in ngrams)
    return [
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(n)
        }
        for ngrams in ngrams_per_text
    ]


def text_statistics(text):
    lines = [line for line in (text or "").split("\n") if split(line)]
    return (
        len(split(text)),
        sum(map(len, split(text))),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(duplicate_ngram_positions([text], 8)[0]),
    )


def shingles(text, shingle_size):
    words = split(lower_ascii(text))
    return set(word_ngrams(words, min(shingle_size, len(words)))) if words else set()


def connected_components(texts, shingle_size, threshold_percent):
    """Map each ID in ``texts`` (ID to text) to the smallest ID in its connected component.

    Two documents are linked if their shingle Jaccard similarity is at least ``threshold_percent``.
    """
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    components = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(
        [doc_id for doc_id in shingle_sets if shingle_sets[doc_id]], 2
    ):
        min_size, max_size = sorted((len(shingle_sets[a]), len(shingle_sets[b])))
        if (
            components[a] is not components[b]
            and 100 * min_size >= threshold_percent * max_size
        ):
            overlap = len(shingle_sets[a] & shingle_sets[b])
            if 100 * overlap >= threshold_percent * (min_size + max_size - overlap):
                merged = components[a] | components[b]
                components.update(dict.fromkeys(merged, merged))
    return {doc_id: min(members) for doc_id, members in components.items()}


def nearest(vectors, query_id, k):
    """Return ``(id, cosine)`` for the query's ``k`` nearest neighbors, excluding itself.

    ``vectors`` maps each ID to its vector.
    """
    query = np.array(vectors[query_id], float)
    similarities = {
        vector_id: float(query @ np.array(vector, float))
        / float(np.linalg.norm(query) * np.linalg.norm(np.array(vector, float)))
        for vector_id, vector in vectors.items()
        if vector_id != query_id
    }
    return sorted(similarities.items(), key=lambda pair: (-pair[1], pair[0]))[:k]


def mixing_targets(sizes, weights, budget=1, max_rate=3):
    targets, remaining_budget = {}, Fraction(budget) * sum(sizes.values())
    while uncapped := [source for source in sizes if source not in targets]:
        unit_share = remaining_budget / sum(weights[source] for source in uncapped)
        capped = [
            name
            for name in uncapped
            if unit_share * weights[name] > max_rate * sizes[name]
        ]
        if not capped:
            return targets | {
                source: unit_share * weights[source] for source in uncapped
            }
        targets |= {source: max_rate * sizes[source] for source in capped}
        remaining_budget -= sum(targets[source] for source in capped)
    return targets


def split_url(url):
    address = (url or "").partition("://")[2]
    host = re.split("[/?#]", address)[0]
    return lower_ascii(host), re.split("[?#]", address[len(host) :])[0]


def longest_matching_site_rule(url, rules):
    """Return the matching ``(action, host, path)`` rule with the longest host + path, or None."""
    host, path = split_url(url)
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule[1]}") and path.startswith(rule[2])
    ]
    return max(matching_rules, key=lambda rule: len(rule[1] + rule[2]), default=None)


def tokenize_license_text(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def detect_licenses(text, signatures):
    """Return ``(first_word, last_word, rule, suppressed)`` for each signature match.

    Evaluates every signature and compares all pairs of matches to determine suppression.
    """
    normalized = " ".join(tokenize_license_text(text))
    hits = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            rule,
        )
        for rule, signature in enumerate(signatures)
        for match in re.finditer(
            f"(?s)(?<![^ ])(?:{signature.regex})(?![^ ])", normalized
        )
    ]

    def suppresses(a, b):
        priority_diff = signatures[a[2]].priority - signatures[b[2]].priority
        if priority_diff:
            return priority_diff > 0 and a[0] <= b[1] and b[0] <= a[1]
        if a[:2] == b[:2]:
            return a[2] < b[2]
        return a[0] <= b[0] and b[1] <= a[1]

    return sorted((*hit, any(suppresses(other, hit) for other in hits)) for hit in hits)


def enumerate_segmentations(text, scores):
    """Return ``(score, pieces)`` for every segmentation of ``text`` into keys of ``scores``."""
    if not text:
        return [(0.0, ())]
    return [
        (scores[text[:end]] + score, (text[:end], *rest))
        for end in range(1, len(text) + 1)
        if text[:end] in scores
        for score, rest in enumerate_segmentations(text[end:], scores)
    ]


def matches_adblock_pattern(pattern, address):
    """Match an ad-block pattern by tracking all reachable positions in ``address``."""
    pattern, address = lower_ascii(pattern), lower_ascii(address)
    positions = set(range(len(address) + 1))
    if pattern.startswith("||"):
        host = re.split("[/?]", address)[0]
        positions = {0, *(i + 1 for i, char in enumerate(host) if char == ".")}
    for token in pattern.removeprefix("||").removesuffix("|"):
        transitions = {i + 1: address[i] for i in positions if i < len(address)}
        if token == "*":
            positions = positions and set(range(min(positions), len(address) + 1))
        elif token == "^":
            non_separators = {
                i for i, char in transitions.items() if re.match("[a-z0-9_.%-]", char)
            }
            positions = (transitions.keys() - non_separators) | (
                positions & {len(address)}
            )
        else:
            positions = {i for i, char in transitions.items() if char == token}
    return len(address) in positions if pattern.endswith("|") else bool(positions)


def depleted_document_ids(rows):
    """Yield the IDs of documents left with too few words after frequent lines are removed.

    Takes ``(doc_id, text, host)`` rows and applies the default line limits.
    """

    def normalize_lines(text):
        return [
            " ".join(split(re.sub("[0-9]+", "0", line)))
            for line in text.lower().split("\n")
        ]

    docs_per_host = Counter(host for *_, host in rows)
    doc_freqs = Counter(
        (host, line)
        for _, text, host in rows
        for line in set(normalize_lines(text or ""))
    )
    frequent = {
        key
        for key, n in doc_freqs.items()
        if n > 50 or n >= 5 and 10 * n > docs_per_host[key[0]]
    }
    for doc_id, text, host in rows:
        n_removed = sum(
            len(split(line))
            for line in normalize_lines(text or "")
            if (host, line) in frequent
        )
        if n_removed and len(split(text)) - n_removed < max(10, 0.3 * len(split(text))):
            yield doc_id
