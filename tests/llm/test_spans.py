"""Repeated passages against a plain search over lists of sentences."""

import random

from pyspark.sql import functions as F

from panelseries.llm.spans import remove_repeated_passages

SCHEMA = "doc_id long, text string, removed string"


def split(text):
    """Sentences as text pieces: a sentence ends after a word in .!? or at a line's end."""
    pieces, now = [], ""
    for line in (text or "").splitlines(keepends=True):
        for word in line.replace("\n", " \n").split(" "):
            now += word + (" " if word not in ("", "\n") else "")
            if word.endswith((".", "!", "?")) or word == "\n":
                if now.strip():
                    pieces.append(now.split())
                now = ""
    return pieces + ([now.split()] if now.strip() else [])


def plain_removed(texts, least_sentences=2, least_words=15, long_sentence=50):
    seen, gone = set(), {}
    for i in sorted(texts):
        parts = split(texts[i])
        runs = []
        for a in range(len(parts)):
            b = a + least_sentences
            while b < len(parts) and sum(map(len, parts[a:b])) < least_words:
                b += 1
            if b <= len(parts) and sum(map(len, parts[a:b])) >= least_words:
                runs.append((a, b))
            if len(parts[a]) >= long_sentence:
                runs.append((a, a + 1))
        for b in range(least_sentences, len(parts) + 1) if runs else ():
            a = b - least_sentences
            while a > 0 and sum(map(len, parts[a:b])) < least_words:
                a -= 1
            if sum(map(len, parts[a:b])) >= least_words:
                runs.append((a, b))
        for a, b in sorted(set(runs)) or [(0, len(parts))] * bool(parts):
            key = tuple(w.lower() for p in parts[a:b] for w in p)
            if key in seen:
                gone.setdefault(i, set()).update(range(a, b))
            seen.add(key)
    return {i: sorted(x) for i, x in gone.items()}


def test_removed_sentences_equal_a_plain_search(spark):
    draw = random.Random(3)
    sentence = lambda: " ".join(f"w{draw.randrange(5000)}" for _ in range(draw.randrange(1, 12))).capitalize() + draw.choice(".!?\n")
    passages = [" ".join(sentence() for _ in range(9)) for _ in range(5)]
    texts = {i: " ".join([*(sentence() for _ in range(6)), draw.choice([*passages, ""]), *(sentence() for _ in range(4))])
             for i in range(60)}
    texts |= {100: None, 101: "", 102: " \n ", 103: "Too short.", 104: "too SHORT.", 105: texts[7], 106: "a. a. " * 40}
    docs = spark.createDataFrame([(i, x, "own") for i, x in texts.items()], SCHEMA)
    out = remove_repeated_passages(docs)
    assert out.columns == [*docs.columns, "removed_sentences"]
    rows = {r.doc_id: r for r in out.collect()}
    want = plain_removed(texts)
    assert {i: r[3] for i, r in rows.items() if r[3]} == want and len(want) > 30
    for i, r in rows.items():
        left = [p for n, p in enumerate(split(texts[i])) if n not in want.get(i, ())]
        assert (r.text is None) == (texts[i] is None)
        assert (r.text or "").split() == [w for p in left for w in p]


def test_repeated_rows_and_empty_tables(spark):
    text = "One sentence that holds a good many words in all. Another one that holds quite as many words too."
    docs = spark.createDataFrame([(1, text, None), (1, text, None), (2, text, None), (None, text, None)], SCHEMA)
    rows = remove_repeated_passages(docs).collect()
    assert len(rows) == 4 and sum(r.removed_sentences is None for r in rows) in (1, 2)
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_long_sentences_ends_of_passages_and_scripts_without_spaces(spark):
    long = " ".join(f"w{i}" for i in range(60)) + "."
    passage = " ".join(f"p{i}" for i in range(20)) + ". Then came more. It ended here."
    han = "".join(chr(0x4E00 + 7 * i) for i in range(40)) + "。" + "".join(chr(0x5E00 + 5 * i) for i in range(30)) + "。"
    texts = [f"{own} before it. {x} {own} after it." for x in (long, passage) for own in ("One", "Two")]
    texts += [f"{own}。{han}{own}。" for own in ("春", "秋")]
    docs = spark.createDataFrame([(i, x, None) for i, x in enumerate(texts)], SCHEMA)
    got = {r.doc_id: (r.removed_sentences, r.text) for r in remove_repeated_passages(docs).collect()}
    assert [got[i] for i in (0, 2, 4)] == [(None, texts[i]) for i in (0, 2, 4)]
    assert got[1] == ([1], "Two before it. Two after it.")
    assert got[3] == ([1, 2, 3], "Two before it. Two after it.")
    assert got[5] == ([1, 2], "秋。秋。")


def test_a_common_run_is_dealt_in_parts(spark):
    passage = "This sentence stands in every one of these many texts. So does this one, word for word as well."
    docs = spark.range(2500).select(F.col("id").alias("doc_id"), F.concat(F.lit("Text "), "id", F.lit(" begins. " + passage)).alias("text"))
    rows = remove_repeated_passages(docs).collect()
    assert len(rows) == 2500
    assert {tuple(r.removed_sentences or ()) for r in rows if r.doc_id} == {(1, 2)}
    assert [r.removed_sentences for r in rows if not r.doc_id] == [None]


def test_texts_are_cut_once_when_the_result_is_filtered(spark):
    passage = "This sentence stands in both of these texts, word for word. So does this one, which ends them both."
    docs = spark.createDataFrame([(1, passage, None), (2, passage, None), (3, "Own text.", None)], SCHEMA)
    left = remove_repeated_passages(docs).where("trim(text) != ''")
    assert left._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert {r.doc_id: r.text for r in left.collect()} == {1: passage, 3: "Own text."}
