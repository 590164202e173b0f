"""URL filtering with a bit-parallel wildcard automaton.

All glob rules are packed side by side into a row of 64-bit words, one bit for each state of each rule. One shift
and two masks then move every rule over the next character of a URL at once (Shift-And), and a whole batch of URLs
moves together.

In a rule ``?`` is any one character but ``/``, ``*`` any run of characters but ``/`` and ``**`` any run at all.
Rules are matched against the whole of host and path. Rules for pages see the path in its plain form, so that neither
escapes nor capitals nor detours through other folders hide a page.
"""

from __future__ import annotations

import re
from functools import lru_cache
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delayflow.llm.textarrays import flat_bytes

# Whole parts of the web, with what to do with them; the longest that fits decides.
SITE_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

# Pages that hold no prose: forms, carts, feeds, archives, media and programs.
PAGE_RULES = [
    "**/login**", "**/signin**", "**/signup**", "**/register/**", "**/logout**", "**/cart/**", "**/checkout**",
    "**/wp-admin/**", "**/cgi-bin/**", "**/search/**", "**/feed/", "**/tag/**", "**.exe", "**.zip", "**.tar.gz",
    "**.jpg", "**.jpeg", "**.png", "**.gif", "**.mp3", "**.mp4", "**.css", "**.js", "ads.**", "*.ads.**",
    "*casino*/**", "*pills*/**", "*xxx*/**",
]


STATE_WORDS = 4_000_000  # how many words of state are held at once, 8 bytes each


@lru_cache(maxsize=8)
def pack(rules: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Masks of all rules: begin states, moves by byte, stays by byte (each over words), and each rule's last state."""
    parts = [re.findall(r"\*\*|.", rule, re.S) for rule in rules]
    sizes = [1 + sum(1 if p == "?" else len(p.encode()) for p in rule if p[0] != "*") for rule in parts]
    bits = sum(sizes)
    begin = np.zeros(bits, bool)
    move, stay = np.zeros((256, bits), bool), np.zeros((256, bits), bool)
    last, at = [], 0
    for rule in parts:
        begin[at] = True
        for part in rule:
            if part[0] == "*":
                stay[:, at] = True
                stay[ord("/"), at] |= part == "**"
                if part == "*":
                    stay[ord("/"), at] = False
            elif part == "?":
                at += 1
                move[:, at] = True
                move[ord("/"), at] = False
                move[0x80:0xC0, at] = False  # later bytes of a character only stay
                stay[0x80:0xC0, at] = True
            else:
                for byte in part.encode():
                    at += 1
                    move[byte, at] = True
        last.append(at)
        at += 1

    def words(flags: np.ndarray) -> np.ndarray:
        wide = np.zeros((*flags.shape[:-1], -(-bits // 64) * 64), bool)
        wide[..., :bits] = flags
        return np.packbits(wide, axis=-1, bitorder="little").view("<u8")

    return words(begin), words(move), words(stay), np.array(last, np.int64)


def matches(rules: list[str], texts: pa.Array) -> np.ndarray:
    """For each text and rule, whether the rule fits the whole text. Null counts as an empty text."""
    packed = pack(tuple(rules))
    rows = max(1, STATE_WORDS // len(packed[0]))
    return np.concatenate([np.zeros((0, len(rules)), bool)] + [
        _matches(packed, texts.slice(at, rows)) for at in range(0, len(texts), rows)])


def _matches(packed: tuple[np.ndarray, ...], texts: pa.Array) -> np.ndarray:
    begin, move, stay, last = packed
    raw, offsets = flat_bytes(texts)
    sizes = np.diff(offsets)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = offsets[:-1][order], sizes[order]
    state = np.repeat(begin[None, :], len(order), axis=0)
    going = len(order)
    for step in range(int(sizes[0]) if len(sizes) else 0):
        going = int(np.searchsorted(-sizes[:going], -step, side="left"))  # texts longer than step stand first
        now, byte = state[:going], raw[starts[:going] + step]
        moved = now << np.uint64(1)
        moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
        state[:going] = (moved & move[byte]) | (now & stay[byte])
    found = np.zeros((len(order), len(last)), bool)
    found[order] = (state[:, last // 64] >> (last % 64).astype(np.uint64)) & np.uint64(1)
    return found


def plain(place: str) -> str:
    """Host and path in lower case, without escapes and without the steps ``.`` and ``..``."""
    steps: list[str] = []
    parts = unquote(place).lower().split("/")
    for part in parts:
        if part == "..":
            del steps[max(1, len(steps) - 1):]  # the host stays
        elif part != ".":
            steps.append(part)
    return "/".join(steps + [""] * (parts[-1] in (".", "..")))


def first_match(rules: list[str], canonical: bool = False):
    """A column function: the place in ``rules`` of the first rule that fits a text (or its plain form), or null."""
    @F.arrow_udf("int")
    def place(texts: pa.Array) -> pa.Array:
        found = matches(rules, pa.array([plain(t or "") for t in texts.to_pylist()], pa.string()) if canonical else texts)
        return pa.array(found.argmax(axis=1).astype(np.int32), mask=~found.any(axis=1))

    return place if rules else lambda _: F.lit(None).cast("int")


def host(url: Column) -> Column:
    """What stands between ``://`` and the path, in lower case; empty for null and for text without ``://``."""
    named = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(named, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """What follows the host, without query and fragment; empty for null and for text without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def filter_urls(pages: DataFrame, url: str, sites: dict[str, str], blocked: list[str]) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to every row.

    A site rule ``name/path`` fits that host and all its subdomains if the path begins as the rule's; the longest
    that fits gives the verdict. Other URLs are blocked if a glob of ``blocked`` fits, and allowed if none does.
    Null or malformed URLs have an empty host and path and fit only rules that fit empty text. Columns of the input
    that have one of the new names are replaced.
    """
    ordered = sorted(sites, key=lambda rule: (-len(rule), rule))
    globs = [form + rule + "**" for rule in ordered for form in ("", "*.")]
    names, verdicts = (F.array(*[F.lit(value) for value in values for _ in range(2)]).cast("array<string>")
                       for values in (ordered, [sites[rule] for rule in ordered]))
    rows = pages.withColumns({"host": host(F.col(url)), "path": path(F.col(url))})
    rows = rows.withColumns({"rule": first_match(globs)(F.concat("host", "path")),
                             "verdict": first_match(blocked, canonical=True)(F.concat("host", "path"))})
    return rows.withColumns({
        "verdict": F.coalesce(F.get(verdicts, F.col("rule")), F.when(F.col("verdict").isNull(), "allow").otherwise("block")),
        "rule": F.get(names, F.col("rule"))})


def page_verdicts(spark, data_dir: str) -> DataFrame:
    """Whether each crawled page may be used, judged by its URL alone."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return filter_urls(pages, "url", SITE_RULES, PAGE_RULES).drop("url")
