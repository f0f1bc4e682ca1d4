"""Labelled findings for the secret scan, made up where no labelled table exists.

Random keys of many shapes take the place of long tokens in real texts, so the
surroundings alone tell little.  Harmless long tokens, such as paths, addresses and
identifiers, are put together from ordinary words in the same way.
"""

from __future__ import annotations

import random
import string
from collections.abc import Callable, Iterator

LOWER, UPPER, DIGITS = string.ascii_lowercase, string.ascii_uppercase, string.digits
MIXED = LOWER + UPPER + DIGITS
# Shapes never shown in training: the threshold is set on them too, so it holds for keys of a new kind.
UNSEEN_SHAPES = ("dotted", "numbered")
PATH_WORDS = ("about archive article assets blog category common content data default docs download en example export "
              "files forum guide help home image index info library local main media news notes old online page photo "
              "posts product project public report research section share source src static store summary team test "
              "thread topic travel update user version video view web weekly world www").split()
ENDINGS = ("", "", ".", "/", ".html", ".txt", ".pdf", ".jpg", ".py", ".com", ".org", ".json", ".tar.gz")


def _draw(rng: random.Random, alphabet: str, least: int, most: int) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(least, most)))


def _prefix(rng: random.Random) -> str:
    """A short vendor mark, at times with the name of an environment behind it."""
    mark = _draw(rng, LOWER, 2, 6)
    sep = rng.choice(["_", "-"])
    return mark + sep + rng.choice(["", "", "live" + sep, "test" + sep, "prod" + sep, "pat" + sep])


KEY_SHAPES: dict[str, Callable[[random.Random], str]] = {
    "mixed": lambda rng: _draw(rng, MIXED, 20, 64),
    "base64": lambda rng: _draw(rng, MIXED + "+/", 22, 86) + rng.choice(["", "=", "=="]),
    "url_safe": lambda rng: _draw(rng, MIXED + "-_", 20, 64),
    "lower": lambda rng: _draw(rng, LOWER + DIGITS, 20, 50),
    "upper": lambda rng: _draw(rng, UPPER + DIGITS, 20, 40),
    "hex": lambda rng: _draw(rng, rng.choice(["0123456789abcdef", "0123456789ABCDEF"]), 24, 64),
    "prefixed": lambda rng: _prefix(rng) + _draw(rng, MIXED, 16, 40),
    "named": lambda rng: rng.choice(PATH_WORDS) + rng.choice(["=", ".", "-"]) + _draw(rng, MIXED, 20, 40),
    "dotted": lambda rng: ".".join(_draw(rng, MIXED + "-_", least, most) for least, most in ((18, 36), (30, 90), (27, 43))),
    "numbered": lambda rng: f"{_draw(rng, LOWER, 3, 5)}-{_draw(rng, DIGITS, 9, 13)}-{_draw(rng, DIGITS, 9, 13)}-{_draw(rng, MIXED, 20, 32)}",
}


def harmless_token(rng: random.Random, words: list[str]) -> str:
    """A long token of ordinary words and numbers, as in paths, addresses, file names and identifiers."""
    sep = rng.choice(["/", "-", "_", ".", "", "mixed", "camel"])
    token = rng.choice(["", "", "/", "//www.", "//", "./", "../"]) if sep in ("/", "mixed") else ""
    while len(token) < 16 or rng.random() < 0.7:
        part = rng.choice(words)
        if sep != "" and rng.random() < 0.2:
            part = str(rng.randrange(rng.choice([100, 2100, 10 ** 8])))
        part = part.capitalize() if rng.random() < 0.1 else part
        if sep == "camel":
            token += part.capitalize()
        else:
            token += part + (rng.choice("//-_.") if sep == "mixed" else sep)
    if rng.random() < 0.05:
        return rng.choice("-=._/") * rng.randint(16, 80)
    token = token.upper() if rng.random() < 0.15 else token
    return token.rstrip("-_./") + rng.choice(ENDINGS)


def made_findings(surroundings: list[tuple[str, str]], words: list[str], n: int,
                  rng: random.Random) -> Iterator[tuple[str, str, str, int, bool]]:
    """(before, secret, after, label, unseen) for ``n`` keys and ``n`` harmless tokens.

    ``surroundings`` are texts before and after real tokens; ``words`` join those that paths are made of.
    """
    surroundings, words = surroundings or [("", "")], [*PATH_WORDS, *words]
    shapes = list(KEY_SHAPES)
    for i in range(n):
        shape = shapes[i % len(shapes)]
        before, after = rng.choice(surroundings)
        yield before, KEY_SHAPES[shape](rng), after, 1, shape in UNSEEN_SHAPES
        before, after = rng.choice(surroundings)
        yield before, harmless_token(rng, words), after, 0, False
