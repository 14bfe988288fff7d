"""Brute-force reference implementations of the corpus operators."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import tiktoken

from fairline.llm.pretokens import SPLIT_PATTERN


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def build_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def find_duplicate_spans(
    docs: list[tuple], min_bytes: int
) -> list[list[tuple[int, int]]]:
    """For each (doc_id, text), return byte spans covered by windows also seen in a lower doc_id."""
    encoded_docs = [
        (math.inf if id_ is None else id_, (text or "").encode()) for id_, text in docs
    ]
    min_id_by_window, spans = {}, {}
    for index, (doc_id, data) in sorted(
        enumerate(encoded_docs), key=lambda item: item[1][0]
    ):
        mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if (
                min_id_by_window.setdefault(data[start : start + min_bytes], doc_id)
                < doc_id
            ):
                mask[start : start + min_bytes] = b"x" * min_bytes
        spans[index] = [match.span() for match in re.finditer(b"x+", mask)]
    return [spans[index] for index in range(len(docs))]


def remove_spans(text: str | None, spans: list[tuple[int, int]]) -> bytes:
    data = bytearray((text or "").encode())
    for start, end in reversed(spans):
        del data[start:end]
    return bytes(data)


def compute_components_and_degrees(
    docs: list[tuple], threshold: float = 0.8
) -> list[tuple]:
    """For each (doc_id, text), return the minimum id in its connected component and its degree."""
    shingle_sets = []
    inverted_index = defaultdict(list)
    for index, (_, text) in enumerate(docs):
        words = split_words((text or "").lower())
        shingle_sets.append(
            {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        )
        for shingle in shingle_sets[-1]:
            inverted_index[shingle].append(index)
    overlap_counts = Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    )
    degrees = Counter()
    components = [{index} for index in range(len(docs))]
    for (a, b), count in overlap_counts.items():
        if count / (len(shingle_sets[a]) + len(shingle_sets[b]) - count) >= threshold:
            degrees.update((a, b))
            if components[a] is not components[b]:
                merged = components[a] | components[b]
                for index in merged:
                    components[index] = merged
    component_doc_ids = [
        {docs[index][0] for index in component} - {None} for component in components
    ]
    return [
        (min(ids, default=None), degrees[index])
        for index, ids in enumerate(component_doc_ids)
    ]


def allocate_source_targets(
    sizes: dict, weight_pattern: tuple, budget: float, max_epochs: float
) -> dict:
    """Allocate the budget by weight, starting with the source that reaches its epoch cap first."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: weight_pattern[index % len(weight_pattern)]
        for index, source in enumerate(sources)
    }
    remaining_size = budget * sum(sizes.values())
    remaining_weight = sum(weights.values())
    targets = {}
    for source in sorted(sources, key=lambda source: sizes[source] / weights[source]):
        targets[source] = min(
            remaining_size * weights[source] / remaining_weight,
            max_epochs * sizes[source],
        )
        remaining_size = remaining_size - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


def split_normalized_words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def contamination(
    text: str | None, items: list[tuple], size=10, shingle=5, share=1.0
) -> tuple:
    """Compare all windows and return the word count, matched word positions and item ids."""
    doc_words = split_normalized_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_normalized_words(item_text)
        window_size = min(size, len(item_words))
        shingle_size = min(shingle, window_size)
        offsets = range(window_size - shingle_size + 1)
        for item_start in range(len(item_words) - window_size + 1 if item_words else 0):
            item_window = item_words[item_start : item_start + window_size]
            for doc_start in range(len(doc_words) - window_size + 1):
                doc_window = doc_words[doc_start : doc_start + window_size]
                matches = (
                    doc_window[i : i + shingle_size]
                    == item_window[i : i + shingle_size]
                    for i in offsets
                )
                if doc_window == item_window or (
                    share < 1 and sum(matches) >= share * len(offsets)
                ):
                    hit_positions.update(range(doc_start, doc_start + window_size))
                    matched_ids.add(item_id)
    return len(doc_words), sorted(hit_positions), sorted(map(str, matched_ids - {None}))


def hash_leaf(*values) -> str:
    length_prefixed = [
        "-" if value is None else f"{len(str(value).encode())}:{value}"
        for value in values
    ]
    return sha256("".join(length_prefixed).encode())


def build_merkle_levels(leaves: list[str], arity: int) -> list[list[str]]:
    levels = [leaves]
    while len(children := levels[-1]) > 1:
        sibling_groups = [
            children[start : start + arity] for start in range(0, len(children), arity)
        ]
        levels.append(
            [sha256("".join(siblings).encode()) for siblings in sibling_groups]
        )
    return levels


def build_merkle_proof(levels: list[list[str]], index: int, arity: int) -> list[dict]:
    steps = []
    for nodes in levels[:-1]:
        start = index - index % arity
        steps.append(
            {"left": nodes[start:index], "right": nodes[index + 1 : start + arity]}
        )
        index //= arity
    return steps


def build_merkle_forest(docs: list[dict], arity: int = 8) -> tuple[list, dict]:
    """Return tree levels (per language, then the top tree) and each leaf's subroot and proof."""
    leaves_by_lang = defaultdict(list)
    for doc in docs:
        leaf = hash_leaf(
            *[doc.get(name) for name in ("doc_id", "source", "lang", "n_chars", "text")]
        )
        leaves_by_lang[doc["lang"]].append(
            (doc["doc_id"] is not None, doc["doc_id"] or 0, leaf)
        )
    langs = sorted(
        leaves_by_lang, key=lambda lang: (lang is not None, (lang or "").encode())
    )
    trees = [
        build_merkle_levels([leaf for *_, leaf in sorted(leaves_by_lang[lang])], arity)
        for lang in langs
    ]
    top_tree = build_merkle_levels([tree[-1][0] for tree in trees], arity)
    proofs = {}
    for tree_id, tree in enumerate(trees):
        for index, leaf in enumerate(tree[0]):
            steps = build_merkle_proof(tree, index, arity) + build_merkle_proof(
                top_tree, tree_id, arity
            )
            proofs.setdefault(leaf, (tree[-1][0], steps))
    return [*trees, top_tree], proofs


def fold(digest: str, proof: list[dict]) -> str:
    for step in proof:
        digest = sha256("".join([*step["left"], digest, *step["right"]]).encode())
    return digest


def infilled(doc_id: int | None, text: str | None) -> tuple:
    """Return (form, prefix length, middle length, output) for the default infilling config."""
    text, digest = text or "", sha256(f"1:{'' if doc_id is None else doc_id}".encode())
    hash_values = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or hash_values[2] % 100 >= 90:
        return "plain", None, None, text
    start, end = sorted(value % (len(text) + 1) for value in hash_values[:2])
    prefix = f"<P>{text[:start]}"
    middle = f"<M>{text[start:end]}"
    suffix = f"<S>{text[end:]}"
    if hash_values[3] % 100 < 20:
        return "spm", start, end - start, suffix + prefix + middle
    return "psm", start, end - start, prefix + suffix + middle
