"""Remove byte strings that an earlier document also holds.

Every byte covered by a string of ``window`` bytes that also starts in a document with
a smaller doc_id is removed.  Strings are judged on the input, not on what is left.

Equal strings must meet without shipping every text to every other.  A window is
anchored at the smallest hash among its short byte groups, so equal windows have
equal anchors wherever they are.  Neighbouring windows with one anchor form a piece.

* Anchors of a single document hold no repeats, which settles most of a corpus.
* Pieces with equal polynomial hashes are combined, so copies of a text cost one piece.  An anchor
  left with one piece repeats as a whole.
* Pieces that differ may share some of their windows.  They are dealt to shards by anchor, and every
  shard sorts the suffixes of its pieces; equal windows are then neighbours, and the smallest
  doc_id among them is known.
* An anchor with very many different pieces, such as those at the edges of a common banner, would
  fill a shard by itself.  Its windows are grouped by their bytes across the cluster instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglens.llm.substring_dedup import _least_of_next as least_of_next
from ratinglens.llm.substring_dedup import _mix as mix
from ratinglens.llm.suffix_sort import BASES, powers, sort_suffixes
from ratinglens.llm.text import MAX_BROADCAST_IDS, broadcast_below
from ratinglens.session import materialize

WINDOW = 50
GROUP_BYTES = 20
BYTES_PER_STEP = 1 << 21
LONGEST_RUN = 64
PIECES_PER_SHARD = 30_000
MAX_PER_ANCHOR = 30_000
FACTORS = BASES[:3]
PIECE_KEY = ["anchor", "content"]
RUN_SCHEMA = "anchor bigint, content bigint, high bigint, begin bigint, end bigint, holder bigint"


class PieceCutter:
    """Cuts texts into pieces: runs of windows with one anchor."""

    def __init__(self, window: int):
        self.window, longest = window, BYTES_PER_STEP + window
        self.powers = powers(BASES[0], longest)
        self.inverse = powers(np.uint64(pow(int(BASES[0]), -1, 1 << 64)), longest)

    def pieces(self, data: np.ndarray, places: np.ndarray, at: int) -> tuple[np.ndarray, ...]:
        """(row, start, anchor, content) of the windows that start in one step from byte ``at``.

        Text i is data[places[i]:places[i + 1]]; ``start`` counts from there.  The lowest bits of
        ``content``, a hash of the piece, are its number of windows less one.
        """
        part = data[at:at + BYTES_PER_STEP + self.window - 1]
        n_windows = len(part) - self.window + 1
        words = np.ndarray(len(part) - 7, "<u8", np.ascontiguousarray(part), strides=(1,))
        n_groups = len(part) - GROUP_BYTES + 1
        groups = mix(sum(factor * words[offset:offset + n_groups]
                          for factor, offset in zip(FACTORS, (0, 8, GROUP_BYTES - 8), strict=True)))
        anchors = least_of_next(groups, self.window - GROUP_BYTES + 1)

        # Windows that would cross the end of a text do not count.
        ends = places[1:][(places[1:] > at) & (places[:-1] < at + len(part))]
        begins = places[:-1][(places[1:] > at) & (places[:-1] < at + len(part))]
        edges = np.zeros(n_windows + 1, np.int32)
        np.add.at(edges, np.clip(np.maximum(ends - self.window + 1, begins) - at, 0, n_windows), 1)
        np.add.at(edges, np.clip(ends - at, 0, n_windows), -1)
        valid = edges.cumsum()[:-1] == 0

        new = ~valid
        new[0] = True
        new[1:] |= (anchors[1:] != anchors[:-1]) | ~valid[:-1]
        stops = np.flatnonzero(new)
        runs = np.diff(np.append(stops, n_windows))[valid[stops]]
        first = stops[valid[stops]]
        # Repetitive texts keep one anchor for long; such runs are cut.
        cuts = -(-runs // LONGEST_RUN)
        nth = np.arange(cuts.sum()) - np.repeat(cuts.cumsum() - cuts, cuts)
        runs = np.minimum(np.repeat(runs, cuts) - nth * LONGEST_RUN, LONGEST_RUN)
        first = np.repeat(first, cuts) + nth * LONGEST_RUN
        n = runs + self.window - 1
        total = np.append(np.uint64(0), np.add.accumulate(part * self.powers[:len(part)]))
        content = mix((total[first + n] - total[first]) * self.inverse[first])
        content = content - content % np.uint64(LONGEST_RUN) + (runs - 1).astype(np.uint64)
        row = np.searchsorted(places, at + first, "right") - 1
        return row, at + first - places[row], anchors[first].view(np.int64), content.view(np.int64)


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values end to end, and where each begins."""
    column = column.cast(pa.large_binary())
    places = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2] or b"", np.uint8)[places[0]:places[-1]], places - places[0]


def _cut_batches(window: int, anchors_only: bool):
    """Arrow function from (doc_id, text) to pieces, or to each anchor's smallest and largest doc_id."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter = PieceCutter(window)
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, (data, places) = batch["doc_id"].to_numpy(), _bytes_of(pc.fill_null(batch["text"], ""))
            for at in range(0, len(data) - window + 1, BYTES_PER_STEP):
                row, start, anchor, content = cutter.pieces(data, places, at)
                if not len(row):
                    continue
                if anchors_only:
                    order = anchor.argsort(kind="stable")
                    anchor, doc_id = anchor[order], ids[row[order]]
                    first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
                    columns = {"anchor": anchor[first], "low": np.minimum.reduceat(doc_id, first),
                               "high": np.maximum.reduceat(doc_id, first)}
                else:
                    columns = {"anchor": anchor, "content": content, "doc_id": ids[row],
                               "start": start}
                yield pa.record_batch([pa.array(c) for c in columns.values()], names=list(columns))

    return cut


def _piece_bytes(content: Column, window: int) -> Column:
    """The length of a piece."""
    return (F.pmod(content, F.lit(LONGEST_RUN)) + window).cast("int")


def _search_shard(window: int):
    """Arrow function from one shard's pieces to runs of windows with the smallest doc_id that holds them."""
    def search(shard: pa.Table) -> pa.Table:
        shard = shard.combine_chunks()
        data, places = _bytes_of(shard["bytes"].chunk(0))
        runs = np.diff(places) - window + 1
        starts = np.arange(runs.sum()) + np.repeat(places[:-1] - (runs.cumsum() - runs), runs)
        ordered, same = sort_suffixes(data, starts, window)
        low = shard["low"].to_numpy()[np.searchsorted(places, ordered, "right") - 1]
        begins = np.flatnonzero(~same)
        holder = np.empty(len(data), np.int64)
        holder[ordered] = np.repeat(np.minimum.reduceat(low, begins), np.diff(np.append(begins, len(low))))
        holder, piece = holder[starts], np.repeat(np.arange(len(runs)), runs)
        first = np.flatnonzero(np.append(True, (holder[1:] != holder[:-1]) | (piece[1:] != piece[:-1])))
        piece, begin = piece[first], starts[first] - places[piece[first]]
        length = np.diff(np.append(first, len(starts)))
        return shard.select(PIECE_KEY + ["high"]).take(piece).append_column("begin", pa.array(begin)).append_column(
            "end", pa.array(begin + length + window - 1)).append_column("holder", pa.array(holder[first]))

    return search


def _search_crowded(pieces: DataFrame, window: int) -> DataFrame:
    """The same runs, one window each, for anchors with very many pieces."""
    each = F.transform(F.sequence(F.lit(0), F.octet_length("bytes") - window), lambda k: F.struct(
        k.cast("bigint").alias("begin"), F.substring("bytes", k + 1, F.lit(window)).alias("bytes")))
    windows = pieces.select(*PIECE_KEY, "low", "high", F.explode(each).alias("window")).select(
        *PIECE_KEY, "low", "high", "window.*")
    holders = windows.groupBy("bytes").agg(F.min("low").alias("holder"))
    return windows.join(holders, "bytes").select(
        *PIECE_KEY, "high", "begin", (F.col("begin") + window).alias("end"), "holder")


def repeated_bytes(docs: DataFrame, window: int = WINDOW, max_per_anchor: int = MAX_PER_ANCHOR) -> DataFrame:
    """(doc_id, start, end): stretches covered by windows that also start in a smaller doc_id; they may overlap."""
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint"), "text")
    shared = materialize(
        texts.mapInArrow(_cut_batches(window, True), "anchor bigint, low bigint, high bigint")
        .groupBy("anchor").agg(F.min("low").alias("low"), F.max("high").alias("high"))
        .where("low < high").select("anchor"), "shared_anchors")
    # Anchors are distinct, so the hash tables are small however often one occurs.
    met = materialize(
        texts.mapInArrow(_cut_batches(window, False), "anchor bigint, content bigint, doc_id bigint, start bigint")
        .join(shared.hint("shuffle_hash"), "anchor", "left_semi"), "shared_pieces")

    pieces = materialize(met.groupBy(*PIECE_KEY).agg(
        F.min(F.struct("doc_id", "start")).alias("first"), F.max("doc_id").alias("high")), "distinct_pieces")
    rivals = materialize(pieces.groupBy("anchor").count().where("count > 1")
                         .select("anchor", (F.col("count") > max_per_anchor).alias("crowded")), "differing_anchors")
    some_crowded = not rivals.where("crowded").isEmpty()
    rivals = broadcast_below(rivals, rivals.count(), MAX_BROADCAST_IDS)
    alone = pieces.join(rivals, "anchor", "left_anti").select(
        *PIECE_KEY, "high", F.lit(0).cast("bigint").alias("begin"), _piece_bytes(F.col("content"), window).cast("bigint").alias("end"),
        F.col("first.doc_id").alias("holder"))

    differing = materialize(pieces.join(rivals, "anchor").groupBy(F.col("first.doc_id").alias("low")).agg(
        F.collect_list(F.struct(*PIECE_KEY, "high", "first.start", "crowded")).alias("wanted")), "differing_pieces")
    n_pieces = differing.agg(F.sum(F.size("wanted"))).first()[0] or 0
    ids = broadcast_below(differing.select("low"), differing.count(), MAX_BROADCAST_IDS)
    length = _piece_bytes(F.col("p.content"), window)
    found = (texts.join(ids, F.col("doc_id") == F.col("low"), "left_semi")
             .join(differing.hint("merge"), F.col("doc_id") == F.col("low"))
             .select("low", F.col("text").cast("binary").alias("text"), F.explode("wanted").alias("p"))
             .select(*(f"p.{c}" for c in PIECE_KEY), "low", "p.high", "p.crowded",
                     F.substring("text", F.col("p.start").cast("int") + 1, length).alias("bytes"))
             .where(F.octet_length("bytes") == _piece_bytes(F.col("content"), window)))
    shard = F.pmod(F.xxhash64("anchor"), F.lit(-(-n_pieces // PIECES_PER_SHARD) or 1))
    runs = alone.unionByName(found.where("NOT crowded").drop("crowded").withColumn("shard", shard)
                             .groupBy("shard").applyInArrow(_search_shard(window), RUN_SCHEMA))
    if some_crowded:
        runs = runs.unionByName(_search_crowded(found.where("crowded"), window))
    repeated = materialize(runs.where("holder < high").drop("high"), "repeated_runs")
    return (met.join(repeated, PIECE_KEY).where("holder < doc_id")
            .select("doc_id", (F.col("start") + F.col("begin")).alias("start"), (F.col("start") + F.col("end")).alias("end")))


def drop_repeated_bytes(docs: DataFrame, window: int = WINDOW, max_per_anchor: int = MAX_PER_ANCHOR) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row of ``docs``; texts count as UTF-8 bytes.

    ``kept`` joins the bytes that are left; it is binary, as a cut may fall inside a
    character.  ``n_spans`` counts the stretches removed.  Null texts are
    empty; texts shorter than a window stay whole, as do documents without a doc_id.
    ``docs`` should hold each doc_id once: rows that share one count as one document, so neither
    repeats the other, and what is removed from one is removed from all.  Other columns are ignored.
    """
    removed = materialize(
        repeated_bytes(docs, window, max_per_anchor).groupBy(F.col("doc_id").alias("cut_id"))
        .agg(F.collect_set(F.struct("start", "end")).alias("cuts")), "removed_bytes")

    @F.pandas_udf("n_removed bigint, n_spans bigint, kept binary")
    def without(texts: pd.Series, cuts: pd.Series) -> pd.DataFrame:
        rows = []
        for text, spans in zip(texts, cuts, strict=True):
            kept, at, n_spans = [], 0, 0
            for start, end in sorted((s["start"], s["end"]) for s in (() if spans is None else spans)):
                if start > at or not n_spans:
                    kept.append(text[at:start])
                    n_spans += 1
                at = max(at, end)
            kept = b"".join([*kept, text[at:]])
            rows.append((len(text) - len(kept), n_spans, kept))
        return pd.DataFrame(rows, columns=["n_removed", "n_spans", "kept"])

    return (docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
            .join(removed, F.col("doc_id") == F.col("cut_id"), "left")
            .select("doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), without("text", "cuts").alias("left"))
            .select("doc_id", "n_bytes", "left.*"))
