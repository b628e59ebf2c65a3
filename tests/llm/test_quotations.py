"""Reply order from quotes in made-up mails."""

from scorewise.llm.quotations import linked_conversations

SCHEMA = "mailbox string, message_id long, sent long, text string, thread string"


def test_nested_quotes_give_the_reply_order(spark):
    # Made up for the test.
    mails = [
        ("a", 1, 10, "When do we meet?\nI am free all week,\nbut for Monday.\n\nAnn"),
        ("a", 2, 11, "On Tuesday Ann wrote:\n> When do we meet?\n> I am free all week, but\n> for Monday.\n\nTuesday is fine."),
        ("a", 3, 12, "Bob wrote:\n> Tuesday   is FINE.\n>> When do we meet?\n\nGood.\n"),
        ("a", 4, 12, ">When do we meet?\nNever."),
        ("a", 5, 13, "> nobody wrote this\nA new matter"),
        ("b", 1, 10, "> When do we meet?\nIn another mailbox"),
        ("a", 6, None, None), ("a", 6, None, None), (None, 7, 1, "x"), ("a", 8, 20, "> Good.\n> > Tuesday is fine.\n" + "long " * 5000),
    ]
    got = {(r.mailbox, r.message_id): r for r in linked_conversations(spark.createDataFrame([(*m, "x") for m in mails], SCHEMA)).collect()}
    assert len(got) == 8
    assert {k: (r.thread, r.depth, r.parent) for k, r in got.items()} == {
        ("a", 1): (1, 0, None), ("a", 2): (1, 1, 1), ("a", 3): (1, 2, 2), ("a", 4): (1, 1, 1), ("a", 5): (5, 0, None),
        ("b", 1): (1, 0, None), ("a", 6): (6, 0, None), ("a", 8): (1, 3, 3)}
    assert [got["a", k].text for k in (2, 3, 4, 5, 6)] == ["Tuesday is fine.", "Good.", "Never.", "A new matter", ""]


def test_lines_that_only_look_like_introductions_stay(spark):
    # Made up for the test.
    mails = [("m", 1, 1, "I checked my notes. This is what I wrote:\nMeet at nine.", ""),
             ("m", 2, 2, "Ann wrote:\n\n> I checked my notes. This is what I wrote:\n> Meet at nine.\nFine. My aunt once wrote:", "")]
    got = {r.message_id: r for r in linked_conversations(spark.createDataFrame(mails, SCHEMA)).collect()}
    assert got[1].text == mails[0][3] and got[2].text == "Fine. My aunt once wrote:"
    assert got[2].parent == 1 and got[2].n_quotes == 3  # two lines and the paragraph that they form


def test_long_chains_and_empty_tables(spark):
    rows = [("m", i, i, (f"> line {i - 1}\n" if i else "") + f"line {i}", "") for i in range(70)]
    got = linked_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.message_id, r.depth, r.thread) for r in got) == [(i, i, 0) for i in range(70)]
    assert linked_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
