"""Quality counts against plain versions, and verdicts on made-up clean and junk texts."""

from __future__ import annotations

import random
import re

from pitwall.llm.quality import judge


def brute_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def texts():
    pick = random.Random(1)
    common = "the of and to in a is that for it".split()
    rare = [f"{a}{b}ing" for a in "bdfgklmnprst" for b in ("al", "er", "in", "oc", "um")]
    clean = [" ".join(pick.choices(common + rare, k=pick.randint(60, 200))) + ".\nÉnd é."
             for _ in range(60)]
    junk = [re.sub(" ", pick.choice([" | ", "!! ", "$$$ ", "### "]), t.upper() if i % 2 else t)
            for i, t in enumerate(clean[:6])]
    plain = [None, "", " \n ", "a a a a", "x y z x y z", "one line\none line\n one line\n\n",
             "long" * 20_000, "same words here " * 40]
    return clean, junk, plain


def test_counts_and_verdicts(spark):
    clean, junk, plain = texts()
    rows = [(i, t, None if i % 7 == 0 else "en", "other") for i, t in enumerate(clean + junk + plain)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words string")
    got = {r.doc_id: r for r in judge(docs).collect()}
    assert len(got) == len(rows)
    for doc_id, text, *_ in rows:
        r, expected = got[doc_id], brute_counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
        assert r.kept == (doc_id < len(clean))
    assert judge(docs.limit(0)).count() == 0
