"""Brute-force reference implementations of the operators, favoring clarity over performance."""

import hashlib
import re
from collections import Counter
from itertools import combinations, groupby
from operator import itemgetter

import xxhash

SEED_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def text_statistics(text):
    """Count words, word characters, symbols, duplicate lines and words in repeated 8-grams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def is_valid_seed(pii_type, value):
    digits = [int(char) for char in value if char in "0123456789"]
    if pii_type == "ip":
        return all(
            len(octet.lstrip("0")) < 4 and int(octet[-3:]) <= 255
            for octet in value.split(".")
        )
    if pii_type == "card":
        doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        return 14 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0
    return pii_type == "email" or 10 <= len(digits) <= 15


def find_seed_spans(text):
    spans = [
        (pii_type, *match.span())
        for pii_type, pattern in SEED_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid_seed(pii_type, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def remove_duplicate_substrings(rows, min_length=50):
    """Return (ID, byte count, removed spans, retained bytes) for each (ID, text) row."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, text in sorted(row for row in encoded_docs if row[0] is not None):
        for start in range(len(text) - min_length + 1):
            first_doc_ids.setdefault(text[start : start + min_length], doc_id)
    results = []
    for doc_id, text in encoded_docs:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - min_length + 1):
            if (
                doc_id is not None
                and first_doc_ids[text[start : start + min_length]] < doc_id
            ):
                duplicate_mask[start : start + min_length] = b"x" * min_length
        removed_spans = tuple(
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        )
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        results.append((doc_id, len(text), removed_spans, retained_bytes))
    return results


def simhash(text):
    """Compute the unsigned SimHash fingerprint over three-word shingles."""
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(tokens[start : start + 3])
        for start in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hash_counts = Counter(
        xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles
    )
    bit_counts = (
        sum(count for value, count in hash_counts.items() if value >> bit & 1)
        for bit in range(64)
    )
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(shingles)
    )


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def find_hamming_pairs(fingerprints, max_distance):
    pairs = combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def shingle_set(text, shingle_size):
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(tokens[start : start + shingle_size])
        for start in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    }


def jaccard_groups(rows, shingle_size):
    """Cluster (ID, text) rows into connected components at Jaccard similarity >= 0.8.

    Returns each row's ID, shingle count, minimum ID in its cluster, and whether the two IDs match.
    """
    shingle_sets = [shingle_set(text, shingle_size) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap
        >= 80 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    roots = components(range(len(rows)), edges)
    min_doc_ids = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            min_doc_ids[roots[i]] = min(doc_id, min_doc_ids.get(roots[i], doc_id))
    return [
        (
            doc_id,
            len(shingle_sets[i]),
            min_doc_ids.get(roots[i]),
            doc_id == min_doc_ids.get(roots[i]),
        )
        for i, (doc_id, _) in enumerate(rows)
    ]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def merkle_leaf(row):
    fields = (
        "-" if value is None else f"{len(str(value).encode())}:{value}" for value in row
    )
    return sha256("".join(fields))


def merkle_path(nodes, index, fan_in):
    """Return the Merkle root and the left and right sibling hashes per level for node ``index``."""
    path = []
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fan_in] for start in range(0, len(nodes), fan_in)
        ]
        index, offset = divmod(index, fan_in)
        path.append(
            ("".join(groups[index][:offset]), "".join(groups[index][offset + 1 :]))
        )
        nodes = [sha256("".join(group)) for group in groups]
    return nodes[0], path


def merkle_proofs(documents, fan_in=16):
    """Return (ID, leaf hash, subtree root, root, proof) for each document, in leaf order."""

    def nulls_first_key(values):
        return [(value is not None, value) for value in values]

    leaves = [
        (source, doc_id, merkle_leaf((doc_id, source, lang, n_chars, text)))
        for doc_id, text, lang, source, n_chars in documents
    ]
    trees = [
        list(source_leaves)
        for _, source_leaves in groupby(
            sorted(leaves, key=nulls_first_key), key=itemgetter(0)
        )
    ]
    subroots = [
        merkle_path([leaf for *_, leaf in tree], 0, fan_in)[0] for tree in trees
    ]
    proofs = []
    for tree_index, tree in enumerate(trees):
        root, upper_path = merkle_path(subroots, tree_index, fan_in)
        for leaf_index, (_, doc_id, leaf) in enumerate(tree):
            subroot, lower_path = merkle_path(
                [leaf for *_, leaf in tree], leaf_index, fan_in
            )
            proofs.append((doc_id, leaf, subroot, root, tuple(lower_path + upper_path)))
    return proofs


def run_bootstrap(contexts, iterations, min_confidence, min_support):
    """Score the entities and patterns discovered from (entity, is_seed, patterns) triples."""
    seed_scores = {entity: 1 for entity, is_seed, _ in contexts if is_seed}
    entity_scores = {}
    pattern_scores = {}
    for _ in range(iterations):
        for pattern in {pattern for *_, patterns in contexts for pattern in patterns}:
            entities = {
                entity for entity, _, patterns in contexts if pattern in patterns
            }
            scores = [
                score
                for entity, score in (entity_scores | seed_scores).items()
                if entity in entities
            ]
            if (
                len(scores) >= min_support
                and sum(scores) / (len(entities) + 1) >= min_confidence
            ):
                pattern_scores[pattern] = sum(scores) / (len(entities) + 1)
        for candidate in {entity for entity, is_seed, _ in contexts if not is_seed}:
            candidate_contexts = [
                patterns for entity, _, patterns in contexts if entity == candidate
            ]
            best_scores = [
                max((pattern_scores.get(p, 0) for p in patterns), default=0)
                for patterns in candidate_contexts
            ]
            if sum(best_scores) / len(best_scores) >= min_confidence:
                entity_scores[candidate] = sum(best_scores) / len(best_scores)
    return entity_scores, pattern_scores
