"""Tokenise documents and pack them into training sequences of fixed capacity.

Packing needs only the number of pieces of each length, at most ``capacity``
numbers at any corpus size.  From these the driver builds bins by minimum bin
slack: the longest piece left opens a bin, and subset sums over the lengths
still available, held as the bits of one integer, give the fullest combination
that fits beside it.  That combination is used as often as the counts allow.  Spark
then numbers the pieces of each length and looks up each number's place.
"""

from __future__ import annotations

import functools
import json
import os
import re
from array import array
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratinglens.session import materialize

TOKENIZER_FILE = "word_bpe_49k.json"
CAPACITY = 4096
END_ID = 1
CACHED_WORDS = 750_000
WORDS_PER_CALL = 256
DOCS_PER_STEP = 500
ROWS_PER_GROUP = 20_000
# How the tokenizer splits words into parts; the same split for plain words is RUNS, on lower-case words with spaces between.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
LETTERS = "a-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
RUNS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[0-9]|[^{LETTERS}0-9 ]+| ")
PLAIN_WORD = re.compile("(?!.*<\\|)[!-~\u00c0-\u024f]*")
BETWEEN_WORDS = b"\xff" * 4  # no id is as large
PIECE_SCHEMA = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                          ("length", pa.int64()), ("ids", pa.binary())])


def read_tokenizer(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """The tokenizer's JSON; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def encode_words(tokenizer: Tokenizer, new: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
    """Each word with its token ids as little-endian 32-bit numbers."""
    groups = [new[i:i + WORDS_PER_CALL] for i in range(0, len(new), WORDS_PER_CALL)]
    encoded = tokenizer.encode_batch([[w.decode("utf-8", "replace") for w in g] for g in groups],
                                     is_pretokenized=True, add_special_tokens=False)
    for group, tokens in zip(groups, encoded, strict=True):
        ids = np.array(tokens.ids, "<u4").tobytes()
        ends = 4 * np.bincount(np.array(tokens.word_ids, int), minlength=len(group)).cumsum()
        start = 0
        for word, end in zip(group, ends.tolist(), strict=True):
            yield word, ids[start:end]
            start = end


def byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself where it is printable, else from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: 256 + i for i, b in enumerate(others)}


class WordEncoder:
    """Token ids of words.  Each word, and each run of letters or symbols within words, is encoded once and kept.

    Words with special tokens or unusual characters always go through the
    tokenizer as they are, as do all words of a tokenizer that splits or normalises in another way.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer, self.known, self.known_runs = Tokenizer.from_str(tokenizer_json), {}, {" ": BETWEEN_WORDS}
        self.model, self.letters = self.tokenizer.model, byte_letters()
        spec = json.loads(tokenizer_json)
        steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        self.splits = ([n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])] == ["NFC", "Replace", "Lowercase"]
                       and [s["type"] for s in steps] == ["Split", "ByteLevel"] and steps[0]["pattern"] == {"Regex": SPLIT})

    def learn(self, words: set[bytes]) -> None:
        """Make sure that ``known`` holds every one of ``words``."""
        if len(self.known) + len(words) > CACHED_WORDS:
            self.known = {}
        if len(self.known_runs) > CACHED_WORDS:
            self.known_runs = {" ": BETWEEN_WORDS}
        new = [word for word in words if word not in self.known]
        texts = b" ".join(new).decode("utf-8", "replace").split(" ")
        plain = [self.splits and PLAIN_WORD.fullmatch(text) is not None for text in texts]
        self.known.update(encode_words(self.tokenizer, [word for word, p in zip(new, plain) if not p]))
        # All plain words are cut at once; their ids are then parted again where the spaces were.
        runs = RUNS.findall(" ".join(compress(texts, plain)).lower())
        for run in {run for run in runs if run not in self.known_runs}:
            spelled = run if run.isascii() else run.encode().decode("latin-1").translate(self.letters)
            self.known_runs[run] = array("I", [token.id for token in self.model.tokenize(spelled)]).tobytes()
        ids = b"".join(map(self.known_runs.__getitem__, runs)).split(BETWEEN_WORDS)
        self.known.update(zip(compress(new, plain), ids))


@functools.lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder per Python worker, so that later tasks find the words of earlier ones."""
    return WordEncoder(tokenizer_json)


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """(doc_id, piece, start, length, ids): every document's tokens in pieces of at most ``capacity``.

    ``ids`` holds little-endian unsigned 32-bit numbers and ends with ``end_id``
    at the document's end.  White space always separates this tokenizer's words, so each
    word is encoded once and then looked up.  A null text is empty and
    yields one piece, the end id alone.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        encoder, end = word_encoder(tokenizer_json), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, DOCS_PER_STEP):
                part = batch.slice(at, DOCS_PER_STEP)
                texts = [(text or "").encode().split() for text in part["text"].to_pylist()]
                encoder.learn(set().union(*texts))
                known, rows = encoder.known, []
                for doc_id, ws in zip(part["doc_id"].to_pylist(), texts, strict=True):
                    ids = b"".join(map(known.__getitem__, ws)) + end
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[start:start + 4 * capacity]
                        rows.append((doc_id, piece, start // 4, len(own) // 4, own))
                yield pa.record_batch([pa.array(column, kind) for column, kind in zip(
                    zip(*rows, strict=True), PIECE_SCHEMA.types, strict=True)], schema=PIECE_SCHEMA)

    return docs.select("doc_id", "text").mapInArrow(
        split, "doc_id bigint, piece int, start bigint, length bigint, ids binary")


def fullest_combination(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length fill ``room`` best; ``counts`` lists lengths in descending order."""
    reach, steps, mask = 1, [], (1 << room + 1) - 1
    for length, count in counts.items():
        for _ in range(min(count, room // length)):
            wider = (reach | reach << length) & mask
            if wider == reach:
                break
            steps.append((length, reach))
            reach = wider
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, {}
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + 1
            total -= length
    return chosen


def plan_bins(counts: dict[int, int], capacity: int = CAPACITY) -> tuple[list[tuple[int, dict[int, int]]], int]:
    """Bins as (how often, pieces of each length), and the number of bins in total."""
    left, plan, n_bins = dict(sorted(counts.items(), reverse=True)), [], 0
    while left:
        longest = next(iter(left))
        others = left | {longest: left[longest] - 1}
        bin_ = fullest_combination(others, capacity - longest)
        bin_[longest] = bin_.get(longest, 0) + 1
        times = min(left[length] // n for length, n in bin_.items())
        for length, n in bin_.items():
            left[length] -= n * times
            if not left[length]:
                del left[length]
        plan.append((times, bin_))
        n_bins += times
    return plan, n_bins


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` added: where each piece lies, without gaps.

    Needs doc_id, piece and ``length`` between 1 and ``capacity``; other columns are
    carried along, columns named like the two new ones are replaced.  An empty table gives an empty result.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    groups = -(-pieces.count() // ROWS_PER_GROUP) or 1
    grouped = pieces.withColumn("group_", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    sizes = materialize(grouped.groupBy("length", "group_").agg(F.count(F.lit(1)).alias("n")), "piece_lengths")
    counts = {row["length"]: row["n"] for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    taken, entries, first = dict.fromkeys(counts, 0), [], 0
    for times, bin_ in plan_bins(counts, capacity)[0]:
        offset = 0
        for length, n in bin_.items():
            entries.append((length << 40 | taken[length], first, n, offset))
            taken[length] += n * times
            offset += n * length
        first += times
    keys, firsts, per_bin, offsets = np.array(sorted(entries), np.int64).reshape(-1, 4).T

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = batch["length"].to_numpy(), batch["number_"].to_numpy()
            at = np.searchsorted(keys, length << 40 | number, "right") - 1
            within = number - (keys[at] & (1 << 40) - 1)
            yield (batch.drop_columns(["number_"])
                   .append_column("sequence_id", pa.array(firsts[at] + within // per_bin[at]))
                   .append_column("offset", pa.array(offsets[at] + within % per_bin[at] * length)))

    before = W.partitionBy("length").orderBy("group_").rowsBetween(W.unboundedPreceding, -1)
    starts = sizes.select("length", "group_", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before_"))
    order = W.partitionBy("length", "group_").orderBy("doc_id", "piece")
    numbered = (grouped.withColumn("nth_", F.row_number().over(order)).join(starts, ["length", "group_"])
                .select(*pieces.columns, (F.col("before_") + F.col("nth_") - 1).alias("number_")))
    schema = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    return numbered.mapInArrow(place, f"{schema}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = CAPACITY) -> DataFrame:
    """Token pieces of every document with their ids and places in the packed sequences."""
    return pack_pieces(token_pieces(docs, tokenizer_json, capacity), capacity)
