"""Turn documents into fill-in-the-middle examples, cut between words or lines.

A share of the documents is cut into prefix, middle and suffix, and the middle
is moved to the end, so that a model learns to fill gaps.

Every byte of a text gets a class from its own kind (word, blank, line break) and the
kind before it.  A wavelet matrix over these classes answers how often a class occurs
up to a place.  The ranks of the classes that begin after a unit's end add up to
the number of units so far, and bisection on that number finds both cuts.  One matrix
serves many documents at once, and all of their cuts are searched together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglens.llm.fm_index import BitVector
from ratinglens.llm.text import WHITE_SPACE, let

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BYTES_PER_STEP = 1 << 22
WORD, BLANK, BREAK = 0, 1, 2
KIND = np.zeros(256, np.uint8)
KIND[list(WHITE_SPACE.encode())] = BLANK
KIND[ord("\n")] = BREAK
# A unit ends before a byte of these (kind, kind before): white space after a word, anything after a line break.
UNIT_ENDS = {"word": [(BLANK, WORD), (BREAK, WORD)],
             "line": [(WORD, BREAK), (BLANK, BREAK), (BREAK, BREAK)]}
CUT_SCHEMA = pa.struct([("n", pa.int64()), ("first", pa.int64()), ("second", pa.int64())])


class WaveletMatrix:
    """Counts of each symbol below ``2 ** n_bits`` before any place of a sequence."""

    def __init__(self, symbols: np.ndarray, n_bits: int):
        self.levels = []
        for shift in range(n_bits - 1, -1, -1):
            bits = (symbols >> shift & 1).astype(bool)
            self.levels.append((shift, BitVector(bits)))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def rank(self, symbol: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs in each stretch [start, end)."""
        for shift, bits in self.levels:
            low, high = bits.ones_before(start), bits.ones_before(end)
            start, end = (bits.zeros + low, bits.zeros + high) if symbol >> shift & 1 else (start - low, end - high)
        return end - start


def find_cuts(data: np.ndarray, offsets: np.ndarray, draws: tuple[np.ndarray, ...], unit: str) -> tuple[np.ndarray, ...]:
    """Units of each text and the code points before its two cuts; text i is data[offsets[i]:offsets[i + 1]].

    A text of n units is cut after ``draw % (n + 1)`` of them, for each of the two draws.
    """
    start, end = offsets[:-1], offsets[1:]
    kind = KIND[data]
    before = np.append(np.uint8(BLANK), kind[:-1])
    before[start[start < end]] = BLANK
    classes = WaveletMatrix(3 * kind + before, 4)

    def ends_until(place: np.ndarray) -> np.ndarray:
        return sum(classes.rank(3 * own + previous, start, place) for own, previous in UNIT_ENDS[unit])

    n = np.where(start < end, ends_until(end) + 1, 0)
    characters = BitVector(data & 0xC0 != 0x80)
    cuts = []
    for draw in draws:
        wanted = draw % (n + 1)
        # The cut lies before the first byte up to which ``wanted`` units have ended.
        low, high = start, np.where(wanted == 0, start, end)
        while (low < high).any():
            middle = low + high >> 1
            enough = ends_until(np.minimum(middle + 1, end)) >= wanted
            low, high = np.where((low < high) & ~enough, middle + 1, low), np.where((low < high) & enough, middle, high)
        cuts.append(characters.ones_before(low) - characters.ones_before(start))
    return n, np.minimum(*cuts), np.maximum(*cuts)


def cut_places(unit: str):
    """Column function (text, draw, draw) to the struct (n, first, second) of :func:`find_cuts`."""
    def steps(texts: pa.Array, draws: list[np.ndarray]) -> Iterator[tuple[np.ndarray, ...]]:
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        places = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data, at = np.frombuffer(texts.buffers()[2] or b"", np.uint8), 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(places, places[at] + BYTES_PER_STEP, "right")) - 1)
            yield find_cuts(data[places[at]:places[to]], places[at:to + 1] - places[at],
                            tuple(draw[at:to] for draw in draws), unit)
            at = to

    @F.arrow_udf("n bigint, first bigint, second bigint")
    def places(texts: pa.Array, one: pa.Array, two: pa.Array) -> pa.Array:
        found = list(steps(texts, [one.to_numpy(zero_copy_only=False), two.to_numpy(zero_copy_only=False)]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.empty(0, np.int64)] * 3
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], fields=list(CUT_SCHEMA))

    return places


def draws(doc_id: Column, seed: int) -> Column:
    """Four numbers below 2**32 that depend on the seed and the document alone."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return let(digest, lambda d: F.array(*(F.conv(F.substring(d, 1 + 8 * i, 8), 16, 10).cast("bigint")
                                           for i in range(4))))


def fill_in_middle(docs: DataFrame, share: int = 50, suffix_first: int = 80, seed: int = 42,
                   unit: str = "word") -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, text): every document, ``share`` percent of them rearranged.

    Rearranged texts read ``<P>prefix<S>suffix<M>middle`` (form psm) or, for
    ``suffix_first`` percent of them, ``<S>suffix<P>prefix<M>middle`` (form spm); any part may be empty.  All
    others keep their text (form plain, lengths null), as do empty texts and
    texts that hold a marker.  A null text counts as empty.

    ``n`` counts the units of the text: words with the white space before them,
    or lines with their break; white space at the end is a unit of its own.  Rows that
    share a doc_id get the same draws.  Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    drawn = docs.select("doc_id", text.alias("text"), draws(F.col("doc_id"), seed).alias("draws"))
    cut = drawn.withColumn("cut", cut_places(unit)("text", F.col("draws")[0], F.col("draws")[1]))
    plain = ((F.col("text") == "") | (F.col("draws")[2] % 100 >= share)
             | F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE))
    form = F.when(plain, "plain").when(F.col("draws")[3] % 100 < suffix_first, "spm").otherwise("psm")
    first, second = F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    prefix = F.substring("text", F.lit(1), first)
    middle = F.substring("text", first + 1, second - first)
    suffix = F.substring("text", second + 1, F.length("text"))
    rearranged = (F.when(F.col("form") == "plain", F.col("text"))
                  .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
                  .otherwise(F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle)))
    moved = F.col("form") != "plain"
    return cut.withColumn("form", form).select(
        "doc_id", F.col("cut.n").alias("n"), "form", F.when(moved, F.col("cut.first")).alias("prefix_chars"),
        F.when(moved, F.col("cut.second") - F.col("cut.first")).alias("middle_chars"), rearranged.alias("text"))


def restore_text(text: Column, form: Column) -> Column:
    """The document behind a text of :func:`fill_in_middle`."""
    parts = F.split(text, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return F.when(form == "plain", text).otherwise(let(parts, lambda p: F.when(
        form == "spm", F.concat(p[2], p[3], p[1])).otherwise(F.concat(p[1], p[3], p[2]))))
