"""Verdicts of the line rules against a plain computation. The texts are made up for the test."""

import random
import re
from collections import Counter, defaultdict

from delayflow.llm import quality

BLANK = " \t\r\x0b\x0c"


def plain_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def expected(rows, most=6, least=0.3):
    def line_key(line):
        return re.sub("[0-9]+", "0", line.lower()).strip(BLANK)

    held = defaultdict(Counter)
    for _, text, host in rows:
        held[host].update({line_key(line) for line in (text or "").split("\n")} - {""})
    out = []
    for doc, text, host in rows:
        words = plain_words(text)
        runs = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        repeated = {i + k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if plain_words(line)]
        kept_lines = [line for line in (text or "").split("\n") if held[host][line_key(line)] <= most or not line_key(line)]
        left = len(plain_words("\n".join(kept_lines)))
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        out.append((doc, len(words), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated),
                    failed, not failed and left >= least * len(words), len(words) - left, "\n".join(kept_lines)))
    return sorted(out, key=str)


def test_verdicts_match_plain_computation(spark):
    rng, rows = random.Random(5), [(1, None, "a"), (2, "", None), (3, " \r\n\r\n", "a")]
    notices = ["  home | help | about  ", "Page %d of the  *menu*", *(f"Read   the\tn{i} page %d # " + " ".join(
        f"x{i}y{k}" for k in "abcdefg") for i in "pqrstuvw")]
    for doc in range(4, 90):
        own = [" ".join(f"w{rng.randrange(4000)}" for _ in range(rng.randrange(1, 12))) for _ in range(rng.randrange(1, 7))]
        shared = rng.sample(notices, rng.randrange(len(notices)))
        lines = [line % doc if "%d" in line else line for line in own + shared] + ["", own[0]]
        rng.shuffle(lines)
        rows.append((doc, rng.choice(["\n", "\r\n"]).join(lines), rng.choice(["a", "b", None])))
    rows += [rows[10]] * 8
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = quality.judge(docs, "doc_id", "text", "source").select(
        "doc_id", "n_words", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_shared_words", "kept_text")
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows)
    assert {row[6] for row in expected(rows) if not row[5]} == {True, False}
