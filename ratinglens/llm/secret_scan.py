"""Find and redact credentials in texts.

Three patterns find assigned passwords and keys, access key ids and long
hexadecimal strings.  A character network then rates every other long token
together with its surroundings and adds those it takes for secrets.  It is
trained on labelled findings; where none are supplied, keys made at random are put in the
place of candidates from all documents.
"""

from __future__ import annotations

import random
import re
import warnings
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglens.llm.char_net import BEFORE, CharNet, calibrate, fit, windows_of
from ratinglens.llm.made_findings import made_findings
from ratinglens.llm.text import bounded_sample
from ratinglens.session import materialize

ASSIGN = re.compile(
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{16,}")
KINDS = ("assign", "access", "hex", "learned")
MAX_FINDINGS = 10_000
MADE_FINDINGS = 6_000
MIN_RECALL = 0.95
SPAN_TYPE = "array<struct<kind: string, start: int, end: int>>"
FINDING_TYPE = "array<struct<before: string, secret: string, after: string, label: int>>"

Span = tuple[str, int, int]


def base_spans(text: str) -> list[Span]:
    """Pattern matches in code points, ordered by start and then kind."""
    found = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def candidates(text: str) -> list[tuple[int, int]]:
    return [m.span() for m in CANDIDATE.finditer(text)]


def _overlaps(start: int, end: int, spans: list[Span]) -> bool:
    return any(start < e and s < end for _, s, e in spans)


def _covered(start: int, end: int, spans: list[Span]) -> bool:
    """Whether ``spans``, ordered by start, together cover the whole stretch."""
    for _, s, e in spans:
        if s <= start < e:
            start = e
    return start >= end


def label_findings(docs: DataFrame) -> DataFrame:
    """(before, secret, after, label) for the candidates of ``docs``; label 1 where a pattern matches too."""
    @F.pandas_udf(FINDING_TYPE)
    def labelled(texts: pd.Series) -> pd.Series:
        return pd.Series([[
            {"before": text[max(0, a - BEFORE):a], "secret": text[a:b], "after": text[b:b + BEFORE],
             "label": int(_overlaps(a, b, spans))}
            for spans in [base_spans(text)] for a, b in candidates(text)] for text in texts.fillna("")])

    return docs.select(F.explode(labelled("text")).alias("finding")).select("finding.*")


def train_net(findings: DataFrame, max_findings: int = MAX_FINDINGS, min_recall: float = MIN_RECALL,
              seed: int = 7, made: int = 0) -> CharNet | None:
    """A calibrated network from about ``max_findings`` findings of each label.

    None, with a warning, if a label has fewer than four secrets.  The labels are sampled
    apart, so secrets that are rare in a large corpus still train the network.
    With ``made`` above zero, as many random keys replace the findings of label 1, in the surroundings
    of all findings, and as many harmless tokens join those of label 0.
    Every secret is also shown without its surroundings, so that the network
    learns its shape and not only the word before it.  One secret in four, with all its
    findings, and whole shapes of made keys are kept for calibration.
    """
    findings = findings.select("before", "secret", "after", "label").where("label IS NOT NULL AND length(secret) > 0")
    findings = materialize(findings.distinct(), "findings")
    sample = pd.concat([
        bounded_sample(findings.where(F.col("label") == label), F.struct("before", "secret", "after"), max_findings).toPandas()
        for label in (0, 1)]).fillna("").sort_values(["secret", "before", "after"], ignore_index=True)
    rng = np.random.default_rng(seed)
    rows = [(*row, False) for row in sample.itertuples(index=False)]
    if made:
        surroundings = [(before, after) for before, _, after, *_ in rows]
        words = sorted({word for before, after in surroundings for word in re.findall(r"[A-Za-z]{3,}", before + " " + after)})
        rows = [row for row in rows if row[3] == 0] + list(made_findings(surroundings, words, made, random.Random(seed)))
    windows, labels, held = [], [], []
    nth: dict[int, dict[str, int]] = {0: {}, 1: {}}
    for before, secret, after, label, unseen in rows:
        number = nth[label].setdefault(secret, len(nth[label]) + 1)
        for left, right in {(before, after), ("", "")} if label else {(before, after)}:
            own = windows_of(left + secret + right, len(left), len(left) + len(secret))
            windows += own
            labels += [label] * len(own)
            held += [unseen or number % 4 == 0] * len(own)
    labels, held = np.array(labels), np.array(held, bool)
    if min(map(len, nth.values())) < 4:
        warnings.warn(f"secrets are found by patterns alone: {len(nth[1])} secrets and {len(nth[0])} other findings "
                      "are too few to train the network", stacklevel=2)
        return None
    net = CharNet.new(rng)
    fit(net, [w for w, h in zip(windows, held, strict=True) if not h], labels[~held], rng)
    calibrate(net, [w for w, h in zip(windows, held, strict=True) if h], labels[held], min_recall)
    return net


def find_secrets(texts: list[str], net: CharNet | None) -> list[list[Span]]:
    """All spans of each text: pattern matches, and accepted candidates that these do not cover wholly."""
    found = [base_spans(text) for text in texts]
    if net is None:
        return found
    places, windows = [], []
    for row, text in enumerate(texts):
        for start, end in candidates(text):
            own = windows_of(text, start, end)
            places += [(row, start, end)] * len(own)
            windows += own
    accepted = {place for place, p in zip(places, net.probabilities(windows), strict=True) if p >= net.threshold}
    learned = [(row, start, end) for row, start, end in accepted if not _covered(start, end, found[row])]
    for row, start, end in learned:
        found[row].append(("learned", start, end))
    return [sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]))) for spans in found]


def redact(text: str, spans: list[Span], mark: str = "<SECRET>") -> str:
    """``text`` with every stretch covered by spans replaced by ``mark``."""
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join(parts) + text[at:]


def default_net(docs: DataFrame) -> CharNet | None:
    """A network trained on made keys among the candidates of all documents."""
    return train_net(label_findings(docs), made=MADE_FINDINGS)


def secret_spans(text: Column, net: CharNet | None) -> Column:
    """Array of (kind, start, end) for a text column; null texts have none."""
    @F.pandas_udf(SPAN_TYPE)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[dict(zip(("kind", "start", "end"), span, strict=True)) for span in spans]
                             for spans in find_secrets(texts.fillna("").tolist(), net)])

    return scan(text)


def scan_secrets(docs: DataFrame, findings: DataFrame | None = None) -> DataFrame:
    """(doc_id, found) for every row of ``docs``; ``found`` lists spans in code points, end exclusive.

    ``findings`` may supply labelled examples as (before, secret, after,
    label).  Null and empty texts have no spans, repeated rows are scanned
    alike, other columns are ignored.
    """
    net = default_net(docs) if findings is None else train_net(findings)
    return docs.select("doc_id", secret_spans(F.col("text"), net).alias("found"))


def redact_secrets(docs: DataFrame, findings: DataFrame | None = None) -> DataFrame:
    """``docs`` with secrets in ``text`` replaced; all rows and columns stay, null texts stay null."""
    net = default_net(docs) if findings is None else train_net(findings)

    @F.pandas_udf("string")
    def cleaned(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = find_secrets(texts.fillna("").tolist(), net)
            yield pd.Series([text and redact(text, spans) for text, spans in zip(texts, found, strict=True)])

    return docs.withColumn("text", cleaned("text"))
