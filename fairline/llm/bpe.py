"""Byte-level byte-pair encoding (BPE) and decoding of a corpus.

Merging byte pairs is the expensive step, and a corpus has far fewer distinct words than total
words. Texts are therefore split into words with their positions, the words are shuffled so that
each distinct word is encoded once per job, and the token ids are joined back in position order.
"""

import base64
import heapq
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    get,
    lit,
    transform,
    when,
)

from fairline.llm.arrays import (
    SpanHasher,
    flatten_bytes,
    flatten_lists,
    list_array,
    portions,
)
from fairline.llm.blocks import (
    BLOCK_BYTES,
    FAN_OUT,
    Block,
    PartitionedCorpus,
    ItemBatch,
    Request,
    distinct_items,
)
from fairline.llm.frames import CHUNK_BYTES, AliasedFrame, iter_text_chunks
from fairline.llm.pretokens import Splitter, make_default_splitter

# The vocabulary is sent to every executor, so its size is limited.
MAX_TOKENS = 2_000_000
# The token lookup stores bytes as Latin-1 characters, so these two are safe to use as sentinels.
SEPARATOR, UNKNOWN = "\u0100", "\u0101"

Ranks = Mapping[bytes, int]


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, in which each line holds a base64-encoded token and its rank."""
    with open(path, "rb") as file:
        entries = [line.split() for line in file if line.strip()]
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def encode(
    docs: DataFrame,
    ranks: Ranks,
    split: Splitter | None = None,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Add an ``ids`` column with the token ids of the full text. A token's id is its rank.

    Each word from ``split`` (the standard pre-tokenizer by default) is encoded independently, with
    no special tokens. Null or empty text yields no ids, and texts and words are never truncated.
    Every row gets a result, including duplicate rows and rows with a null ``doc_id``. Other columns
    pass through, and empty input yields empty output. ``block_bytes`` bounds task memory and
    ``fan_out`` bounds the rows per group. Neither affects the result.
    """
    _validate_ranks(ranks)
    corpus = PartitionedCorpus(docs, block_bytes, fan_out)
    split_kwargs = {
        "split": split or make_default_splitter(),
        "n_buckets": corpus.count,
    }
    encoded = corpus.ask(
        partial(_build_word_request, **split_kwargs),
        partial(distinct_items, key="word"),
        partial(_encode_words, ranks=ranks),
    )
    return corpus.finish(
        encoded, partial(_assemble_token_ids, **split_kwargs), "ids array<int>"
    )


def decode(df: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode the ``ids`` column into a new binary column, ``decoded``.

    This is a map-side join with the token lookup, which is embedded in the query plan as an array
    indexed by id. Each list is decoded in place, since exploding to one row per token would cost
    far more.

    A null or empty list yields empty bytes. A null or out-of-vocabulary id makes the row's result
    null. Every row gets a result, and other columns pass through.
    """
    lookup = _build_token_lookup(ranks)
    tokens = transform(coalesce("ids", array()), lambda token_id: get(lookup, token_id))
    aliased = AliasedFrame(df, joined=array_join(tokens, "", null_replacement=UNKNOWN))
    decoded = when(~col("joined").contains(UNKNOWN), F.encode("joined", "ISO-8859-1"))
    return aliased.restore(aliased.rows, decoded=decoded)


def merge_pairs(word: bytes, ranks: Ranks) -> list[int]:
    """Encode one word by repeatedly merging the lowest-ranked adjacent pair, leftmost first.

    Merge candidates are kept in a heap, so a very long word takes O(n log n) rather than O(n^2).
    """
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    # end_of maps a token's start offset to its end (0 if no token starts there); start_of is the inverse.
    end_of = list(range(1, size + 1))
    start_of = list(range(-1, size))
    heap = [
        (rank, start, start + 1, start + 2)
        for start in range(size - 1)
        if (rank := ranks.get(word[start : start + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if end_of[start] != middle or end_of[middle] != end:
            continue
        end_of[start], end_of[middle], start_of[end] = end, 0, start
        if start and (rank := ranks.get(word[start_of[start] : end])) is not None:
            heapq.heappush(heap, (rank, start_of[start], start, end))
        if end < size and (rank := ranks.get(word[start : end_of[end]])) is not None:
            heapq.heappush(heap, (rank, start, end, end_of[end]))
    return [ranks[word[start:end]] for start, end in enumerate(end_of) if end]


def _validate_ranks(ranks: Ranks) -> None:
    if len({rank for rank in ranks.values() if 0 <= rank < MAX_TOKENS}) < len(ranks):
        raise ValueError(
            f"Tokens must have different ranks, from 0 and below {MAX_TOKENS}."
        )
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError("A byte-level vocabulary needs a token for every single byte.")


def _build_token_lookup(ranks: Ranks) -> Column:
    """Build an array of tokens indexed by id. Spark constant-folds the split, so it runs once."""
    _validate_ranks(ranks)
    tokens = [UNKNOWN] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token.decode("latin-1")
    return F.split(lit(SEPARATOR.join(tokens)), SEPARATOR)


class BlockWords(NamedTuple):
    """A block's distinct words, sorted by bucket.

    For each chunk of texts, ``portions`` yields every word's index into ``distinct`` and the
    offsets at which the texts start.
    """

    distinct: pa.Array
    buckets: np.ndarray
    portions: Iterator[tuple[np.ndarray, np.ndarray]]


def _extract_words(block: Block, split: Splitter, n_buckets: int) -> BlockWords:
    splits = (
        split(block.texts[chunk_slice]) for chunk_slice in iter_text_chunks(block.texts)
    )
    dict_chunks, text_offsets = zip(
        *[(words.dictionary_encode(), offsets) for words, offsets in splits]
    )
    dict_chunks = pa.chunked_array(dict_chunks).unify_dictionaries().chunks
    distinct = dict_chunks[0].dictionary
    chunk_slices = portions(np.diff(flatten_bytes(distinct)[1]), CHUNK_BYTES)
    hashes = [
        np.empty(0, np.uint64),
        *[_hash_words(distinct[chunk_slice]) for chunk_slice in chunk_slices],
    ]
    buckets = (np.concatenate(hashes) % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(buckets, kind="stable")
    inverse_order = np.argsort(order)
    word_indices = (inverse_order[chunk.indices.to_numpy()] for chunk in dict_chunks)
    return BlockWords(
        distinct.take(order), buckets[order], zip(word_indices, text_offsets)
    )


def _hash_words(words: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(words)
    return SpanHasher(data).hashes(offsets[:-1], offsets[1:])


def _build_word_request(block: Block, split: Splitter, n_buckets: int) -> Request:
    words = _extract_words(block, split, n_buckets)
    return Request(pa.record_batch({"bucket": words.buckets, "word": words.distinct}))


def _encode_words(words: ItemBatch, ranks: Ranks) -> ItemBatch:
    ids = [merge_pairs(word, ranks) for word in words["word"].to_pylist()]
    return pa.record_batch({"ids": pa.array(ids, pa.list_(pa.int32()))})


def _assemble_token_ids(
    block: Block, split: Splitter, n_buckets: int
) -> dict[str, pa.Array]:
    ids_by_word = (
        block.answers["ids"] if block.answers else pa.array([], pa.list_(pa.int32()))
    )
    id_chunks = []
    for word_indices, text_offsets in _extract_words(block, split, n_buckets).portions:
        flat_ids, offsets = flatten_lists(ids_by_word.take(word_indices))
        id_chunks.append(list_array(flat_ids, offsets[text_offsets]))
    return {"ids": pa.chunked_array(id_chunks)}
