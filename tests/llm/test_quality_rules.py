import re
from collections import Counter

from bookingflow.llm.quality_rules import document_quality, judge_quality, keep_good_documents

SCHEMA = "doc_id long, text string, n_words string, row string"
PROSE = " ".join(f"the river{i} and its bank{i} of sand" for i in range(12))


def expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    phrases = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen, covered = Counter(phrases), set()
    for i, phrase in enumerate(phrases):
        if seen[phrase] > 1:
            covered |= {i, i + 1, i + 2}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_statistics_equal_a_plain_count(spark):
    texts = [None, "", " \t\n", "one", "a b c a b c", "a b a b a b a b", "x\ny\nx\n \n \nx", PROSE, PROSE.upper(),
             "é ü #|# <b>\n" * 30, "to " * 5000, PROSE, "a b c d a b c e b c d"]
    docs = spark.createDataFrame([(i, t, "other", "other") for i, t in enumerate(texts)], SCHEMA)
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for r in judge_quality(docs).select("row.doc_id", *columns).collect():
        assert tuple(r)[1:] == expected(texts[r[0]]), texts[r[0]]


def test_prose_stays_and_junk_goes_with_columns_unchanged(spark):
    junk = ["short text", None, " | ".join(PROSE.split()), "!! ".join(PROSE.upper().split()), "word " * 200]
    docs = spark.createDataFrame([(i, t, "a", "b") for i, t in enumerate([PROSE, PROSE, *junk])], SCHEMA)
    kept = keep_good_documents(docs)
    assert kept.schema == docs.schema
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1]
    assert keep_good_documents(docs.limit(0)).count() == 0


def test_labelled_documents_are_judged_as_labelled(spark, tiny):
    labels = {r[0]: r[1] for r in spark.read.parquet(f"{tiny}/labels.parquet").select("doc_id", "quality").collect()}
    rows = [r for r in document_quality(spark, tiny).collect() if r.doc_id in labels and not r.base_failed]
    assert len(rows) > 20 and all(r.kept == (labels[r.doc_id] == 1) for r in rows)
