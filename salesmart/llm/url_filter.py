"""URL filter rules matched all at once by a bit-parallel wildcard automaton.

Every character of every rule is one bit of a state that spans several 64-bit
words. Reading one character of a URL shifts the state and masks it, which
moves all rules together; a wildcard keeps its bit alive.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``verdict`` for URLs that ``glob`` matches; ``name`` is reported if given.

    A glob covers a dot, the host and the path. ``*`` stands for any run of
    characters; before the first slash it stays within the host.
    """

    glob: str
    verdict: str
    name: str | None = None


def site_rule(verdict: str, host: str, path: str) -> Rule:
    """A rule for a host with all its subdomains and the paths that start with ``path``."""
    return Rule(f"*.{host}{path}*", verdict, host + path)


#: Advertising and tracking addresses, blocked where no site rule decides.
TRACKER_RULES = (
    Rule("*.ads.*/*", "block"),
    Rule("*.adserver.*/*", "block"),
    Rule("*.doubleclick.net/*", "block"),
    Rule("*/adclick*", "block"),
    Rule("*/tracking-pixel*", "block"),
)


class Automaton:
    """Shift-And masks of many globs, packed one after another."""

    def __init__(self, globs: Sequence[str]):
        # Each glob has a first bit for "nothing read yet" and one for each literal byte.
        literals = [glob.replace("*", "").encode() for glob in globs]
        bits = sum(len(x) + 1 for x in literals)
        step, loop = np.zeros((256, bits), dtype=bool), np.zeros((256, bits), dtype=bool)
        first, self.last, at = [], [], 0
        for glob in globs:
            first.append(at)
            in_host = True
            for byte in glob.encode():
                if byte == ord("*"):
                    loop[:, at] = True
                    loop[ord("/"), at] = not in_host
                else:
                    at += 1
                    step[byte, at] = True
                    in_host &= byte != ord("/")
            self.last.append(at)
            at += 1
        start = np.zeros((1, bits), dtype=bool)
        start[0, first] = True
        self.start, self.step, self.loop = (self._words(x) for x in (start, step, loop))

    @staticmethod
    def _words(bits: np.ndarray) -> np.ndarray:
        padded = np.zeros((len(bits), max(1, -(-bits.shape[1] // 64)) * 64), dtype=bool)
        padded[:, : bits.shape[1]] = bits
        return np.packbits(padded, axis=1, bitorder="little").view("<u8")

    def match(self, texts: list[bytes]) -> np.ndarray:
        """Which glob (column) matches which text (row) from end to end."""
        order = np.argsort([-len(x) for x in texts], kind="stable")
        lengths = np.array([len(texts[i]) for i in order], dtype=np.int64)
        joined = np.frombuffer(b"".join(texts[i] for i in order) or b"\0", dtype=np.uint8)
        begins = np.cumsum(lengths) - lengths
        state = np.repeat(self.start, len(texts), axis=0)
        for k in range(int(lengths.max(initial=0))):
            live = int(np.searchsorted(-lengths, -k, side="left"))  # texts longer than k come first
            now, read = state[:live], joined[begins[:live] + k]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:live] = (moved & self.step[read]) | (now & self.loop[read])
        found = np.zeros((len(texts), len(self.last)), dtype=bool)
        for glob, bit in enumerate(self.last):
            found[order, glob] = (state[:, bit // 64] >> np.uint64(bit % 64)) & np.uint64(1)
        return found


def judge_urls(pages: DataFrame, rules: Sequence[Rule], default: str = "allow") -> DataFrame:
    """page_id, host, path, rule and verdict of every row of ``pages`` (page_id, url).

    The host follows the first ``://``, with A-Z lower-cased; a null URL or one
    without ``://`` has an empty host and path. Of the named rules that match,
    the longest name wins and the earlier rule on a tie. Where none matches,
    ``rule`` is null and the first matching rule without a name decides, else
    ``default``.
    """
    automaton = Automaton([rule.glob for rule in rules])
    order = sorted(range(len(rules)), key=lambda i: (rules[i].name is None, -len(rules[i].name or "")))
    names = np.array([*(rules[i].name for i in order), None], dtype=object)
    verdicts = np.array([*(rules[i].verdict for i in order), default], dtype=object)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [f".{host}{path}".encode() for host, path in zip(batch["host"].to_pylist(), batch["path"].to_pylist(), strict=True)]
            found = np.c_[automaton.match(texts)[:, order], np.ones(len(texts), dtype=bool)]
            best = found.argmax(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names[best], pa.string()), pa.array(verdicts[best], pa.string())],
                names=["page_id", "host", "path", "rule", "verdict"],
            )

    address = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce("url", F.lit(""))
    parts = pages.select(
        "page_id",
        F.translate(F.regexp_extract(url, address, 1), _UPPER, _LOWER).alias("host"),
        F.regexp_extract(url, address, 2).alias("path"),
    )
    return parts.mapInArrow(judge, "page_id long, host string, path string, rule string, verdict string")
