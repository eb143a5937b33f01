from bookingflow.llm.chats import render_chats, rendered_conversations

SCHEMA = "conv_id long, turn long, role string, text string, n string, part string"


def frame(spark, logs):
    """Made-up chat turns, one conversation per text, a letter for each turn."""
    rows = [(conv, k, "user" if k % 2 == 0 else "assistant", letter, "x", "y")
            for conv, log in logs.items() for k, letter in enumerate(log)]
    return spark.createDataFrame(rows, SCHEMA)


def test_only_longest_conversations_stay(spark):
    logs = {1: "a", 2: "ab", 3: "abcde", 4: "abx", 5: "abcde", 6: "ba", 7: "bcde", 8: "abcd"}
    turns = frame(spark, logs)
    for table in (turns, turns.union(turns).repartition(3)):
        found = {}
        for r in sorted(render_chats(table, turns_a_part=2).collect(), key=lambda r: (r.conv_id, r.part)):
            found[r.conv_id] = found.get(r.conv_id, "") + "".join(r.text.split("\n")[1::2])
        assert found == {k: logs[k] for k in (3, 4, 6, 7)}


def test_parts_joined_are_the_whole_conversation(spark):
    turns = frame(spark, {1: "abcdefg", 2: "abc", 3: "xy"})
    whole = {r.conv_id: (r.n_turns, r.text) for r in render_chats(turns).collect()}
    joined = {}
    for r in sorted(render_chats(turns, turns_a_part=3).collect(), key=lambda r: (r.conv_id, r.part)):
        n, text = joined.get(r.conv_id, (0, ""))
        joined[r.conv_id] = n + r.n_turns, text + r.text
    assert joined == whole and whole.keys() == {1, 3}


def test_rendering_and_odd_rows(spark):
    rows = [(1, 0, "user", "hello", "x", "y"), (1, 1, None, None, "x", "y"), (2, None, "user", "z" * 100_000, "x", "y")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r.conv_id: r for r in render_chats(docs).collect()}
    assert found[1].text == "<|user|>\nhello\n<||>\n\n" and found[1].n_turns == 2 and len(found[2].text) > 100_000
    assert render_chats(docs.limit(0)).count() == 0


def test_corpus_folder(spark, tiny):
    assert rendered_conversations(spark, tiny).count() > 0
