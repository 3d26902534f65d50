"""Judge web addresses by glob rules, all rules at once.

Every rule is a row of states in one long bit mask that spans as many 64-bit words as
the rules need.  A byte of the address moves all of them in one step: states advance
where their next character fits (shift and mask) and wildcards hold theirs.  After the
last byte, the mask tells which rules match the whole address.  The addresses of a batch
advance side by side.

Globs are matched against ``.host/path``: ``?`` is one character and ``*`` any run of
them, both within a host or path segment; ``**`` is any run at all; a backslash takes the
character after it as it is.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.functions import arrow_udf

from stratalake.session import read_input, ship_package

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class UrlRule:
    """``name`` is reported for addresses that ``glob`` matches; the later of two rules wins."""

    glob: str
    verdict: str
    name: str | None = None


def site_rules(sites: Sequence[tuple[str, str]]) -> list[UrlRule]:
    """Rules for (verdict, ``host/path``): the host, its subdomains, and every path that starts so.

    The longest site wins, as it comes last.
    """
    literal = [(re.sub(r"([*?\\])", r"\\\1", site), verdict, site) for verdict, site in sorted(sites, key=lambda s: len(s[1]))]
    return [UrlRule(f"*.{glob}**", verdict, site) for glob, verdict, site in literal]


#: Files and pages that hold no prose, wherever they lie.
NO_PROSE = [UrlRule(glob, BLOCK) for glob in (
    "**.jpg", "**.jpeg", "**.png", "**.gif", "**.svg", "**.css", "**.js", "**.zip", "**.gz", "**.exe", "**.mp3", "**.mp4",
    "**/wp-login.php", "**/cgi-bin/**")]
#: Sites that the corpus takes or leaves as a whole.
SITES = [(BLOCK, "net/"), (ALLOW, "example.net/en/"), (BLOCK, "example.com/de/"), (ALLOW, "org/fr/")]


class GlobAutomaton:
    """All ``globs`` as one bit-parallel automaton over bytes."""

    def __init__(self, globs: Sequence[str]):
        nothing, every, single = np.zeros(256, bool), np.ones(256, bool), np.eye(256, dtype=bool)
        within = ~single[ord("/")]
        follows = (np.arange(256) & 0xC0) == 0x80           # bytes inside a character
        enter, stay = [], []                                # for each state, the bytes that lead to it and those that hold it
        starts, self.accept = [], []
        for glob in globs:
            starts.append(len(enter))
            enter.append(nothing)
            stay.append(nothing)
            for mark in re.findall(r"\\.|\*\*|.", glob, re.DOTALL):
                if mark in ("*", "**"):
                    stay[-1] = stay[-1] | (within if mark == "*" else every)
                elif mark == "?":
                    enter.append(within & ~follows)
                    stay.append(follows)
                else:
                    enter.extend(single[b] for b in mark[-1].encode())
                    stay.extend(nothing for _ in mark[-1].encode())
            self.accept.append(len(enter) - 1)
        empty = [nothing] * (64 - len(enter) % 64)          # up to whole words
        start = np.isin(np.arange(len(enter) + len(empty)), starts)[None]
        enter, stay = (np.stack([*m, *empty], axis=1) for m in (enter, stay))
        self.start, self.enter, self.stay = (np.packbits(m, axis=1, bitorder="little").view(np.uint64) for m in (start, enter, stay))

    def matches(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """For each glob in turn, whether it matches each of the strings that ``offsets`` cut from ``data``."""
        sizes = np.diff(offsets)
        order = np.argsort(-sizes, kind="stable")
        begins, falling = offsets[:-1][order], -sizes[order]
        state = np.repeat(self.start, len(sizes), axis=0)
        for at in range(int(sizes.max(initial=0))):
            live = np.searchsorted(falling, -at)            # the strings longer than this come first
            byte, now = data[begins[:live] + at], state[:live]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:live] = moved & self.enter[byte] | now & self.stay[byte]
        final = np.empty_like(state)
        final[order] = state
        for bit in self.accept:
            yield final[:, bit // 64] >> np.uint64(bit % 64) & np.uint64(1) > 0


def last_match(globs: Sequence[str]) -> Callable[[Column], Column]:
    """A function of a text column: the index of the last glob that matches all of it, or null."""
    def judge(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = GlobAutomaton(globs)
        for texts in columns:
            raw = texts.cast(pa.large_binary()).fill_null(b"")
            offsets = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset:raw.offset + len(raw) + 1]
            data = np.frombuffer(raw.buffers()[2] or b"", np.uint8)
            found = np.full(len(texts), -1, np.int32)
            for i, hit in enumerate(automaton.matches(data, offsets)):
                found[hit] = i
            yield pa.array(found, mask=found < 0)

    return arrow_udf(judge, "int")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What lies after the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; then up to ``?`` or ``#``.

    Both are empty for null and for text without ``://``.
    """
    rest = F.when(F.contains(url, F.lit("://")), F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), upper, upper.lower())
    return host, F.regexp_extract(rest, r"^[^/?#]*(/[^?#]*)?", 1)


def judge_urls(spark: SparkSession, pages: DataFrame, rules: Sequence[UrlRule], otherwise: str = ALLOW) -> DataFrame:
    """page_id, host, path, rule, verdict and glob for every row of ``pages``.

    ``rule`` is the name of the last rule that matches and ``glob`` its pattern.  Addresses
    that no rule matches, null and empty ones among them, are judged ``otherwise``.  Reads
    page_id and url only; repeated rows are judged one by one.
    """
    ship_package(spark)
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    found = parts.withColumn("last", last_match([r.glob for r in rules])(F.concat(F.lit("."), "host", "path")))

    def of_rule(values: Sequence[str | None]) -> Column:
        return F.get(F.array(*map(F.lit, values)).cast("array<string>"), F.col("last"))

    return found.select("page_id", "host", "path", of_rule([r.name for r in rules]).alias("rule"),
                        F.coalesce(of_rule([r.verdict for r in rules]), F.lit(otherwise)).alias("verdict"), of_rule([r.glob for r in rules]).alias("glob"))


def run_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every page's address: sites first, then files and pages without prose."""
    return judge_urls(spark, read_input(spark, tables_dir, "pages"), [*NO_PROSE, *site_rules(SITES)])
