"""URL verdicts from host rules and a weighted vocabulary.

Curated rules decide first.  Every other URL is searched for vocabulary terms
with an Aho-Corasick automaton.  A hit counts only between non-alphanumeric
characters, so ``essex.example`` holds no term.  A strict term weighs enough
to reject a URL alone; soft terms weigh one each, and only distinct ones add up.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REJECT_AT = 2
# Words of sites that hold no text worth reading, in English, German, French and Spanish.
STRICT_TERMS = tuple("""
    bdsm blowjob bukkake casino casinos cumshot escort escorts gangbang hentai kasino keygen keygens malware milf milfs
    phishing porn porno pornhub pornos pornografia pornographie putas redtube roulette spam spyware viagra cialis
    voyeurweb warez xhamster xnxx xvideos xxx youporn""".split())
# Words that harmless pages use too; only several different ones count against a page.
SOFT_TERMS = tuple("""
    ads adult adulte adultos amateur apuestas apuesta bet bets betting bonus cam cams cheap crack cracked cracks credito
    dating deal deals desnudas erotic erotica erotik erotique farm free gambling geil glücksspiel gratis gratuit hack
    hacks hot jackpot kostenlos kredit loan loans lottery lotto nackt nude nudes nues paris-sportifs payday pharmacy
    pills poker prize promo putes rencontres replica serial sex sexe sexo sexy singles slots spielautomaten sportwetten
    sweepstakes torrent torrents track tragaperras webcam wetten win""".split())


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path; both empty for null and for URLs without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def build_automaton(terms: dict[str, int]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for term, weight in terms.items():
        automaton.add_word(term, (term, weight))
    automaton.make_automaton()
    return automaton


def url_weight(automaton: ahocorasick.Automaton, url: str) -> int:
    """The summed weight of the distinct terms that stand alone in ``url``, in any case."""
    url, found = url.lower(), {}
    for last, (term, weight) in automaton.iter(url):
        before, after = last - len(term), last + 1
        if (before < 0 or not url[before].isalnum()) and (after == len(url) or not url[after].isalnum()):
            found[term] = weight
    return sum(found.values())


def matching_rule(rules: dict[str, list[str]], host: str, path: str) -> str | None:
    """The longest rule whose host is ``host`` or a parent of it and whose path starts ``path``."""
    fitting, domain = [], host
    while domain:
        fitting += [domain + start for start in rules.get(domain, ()) if path.startswith(start)]
        domain = domain.partition(".")[2]
    return max(fitting, key=len, default=None)


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = (),
                strict: Sequence[str] = STRICT_TERMS, soft: Sequence[str] = SOFT_TERMS) -> DataFrame:
    """(page_id, host, path, rule, weight, verdict) for every row of ``pages``.

    ``rules`` are (verdict, host, path) with verdict ``allow`` or ``block``; a
    rule fits its host and all subdomains, and the longest fitting rule wins.
    ``rule`` is null where none fits.  A URL that is null, blank or without
    ``://`` has an empty host and path, so no rule fits; the vocabulary still
    judges what text there is.  Repeated rows are judged alike, other columns
    are ignored.
    """
    by_host: dict[str, list[str]] = {}
    for _, host, path in rules:
        by_host.setdefault(host, []).append(path)
    verdicts = {host + path: verdict for verdict, host, path in rules}
    terms = dict.fromkeys(soft, 1) | dict.fromkeys(strict, REJECT_AT)

    @F.pandas_udf("rule string, weight int, verdict string")
    def judge(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        automaton = build_automaton(terms)
        for urls, hosts, paths in batches:
            rule = [matching_rule(by_host, h, p) for h, p in zip(hosts, paths, strict=True)]
            weight = [url_weight(automaton, url) if url else 0 for url in urls]
            verdict = [verdicts[r] if r else "block" if w >= REJECT_AT else "allow"
                       for r, w in zip(rule, weight, strict=True)]
            yield pd.DataFrame({"rule": rule, "weight": weight, "verdict": verdict})

    host, path = url_parts(F.col("url"))
    return (pages.select("page_id", "url", host.alias("host"), path.alias("path"))
            .select("page_id", "host", "path", judge("url", "host", "path").alias("judged"))
            .select("page_id", "host", "path", "judged.*"))
