from tradescope.llm.quotations import conversations

# Messages made up for the test.
MESSAGES = [
    (1, "Shall we meet?\nOn Monday."),
    (2, "> Shall we meet?\n> On Monday.\n\nMonday is fine."),
    (3, "On 5 May, A wrote:\n> > shall we  meet?\n> > on Monday.\n>\n> Monday is fine.\nSee you."),
    (4, ">> Shall we meet? On Monday.\n> Monday is fine.\nI can't come."),
    (5, "> Nobody said this.\nHello."),
    (6, None), (7, ""), (8, "> Something said later."), (9, "Something said later."),
    (10, "Shall we meet? On Monday."), (11, "> Shall we meet?\n> On Monday.\nWhere?"),
    (12, "> I can't come.\nA pity."), (12, "> I can't come.\nA pity."), (None, "No id."),
]


def test_conversations_follow_quotes(spark):
    table = spark.createDataFrame([(i, t, 0) for i, t in MESSAGES], "message_id long, text string, depth int")
    rows = {r.message_id: r for r in conversations(table).collect()}
    assert {i: r.reply_to for i, r in rows.items()} == {
        1: None, 2: 1, 3: 2, 4: 2, 5: None, 6: None, 7: None, 8: None, 9: None, 10: None, 11: 10, 12: 4}
    assert {i: (r.conversation_id, r.depth) for i, r in rows.items() if r.conversation_id != i} == {
        2: (1, 1), 3: (1, 2), 4: (1, 2), 11: (10, 1), 12: (1, 3)}
    assert [rows[i].text for i in (2, 3, 4, 6)] == ["Monday is fine.", "See you.", "I can't come.", ""]
    assert conversations(table.limit(0)).count() == 0


def test_a_long_chain_of_replies(spark):
    texts = [(i, f"> message {i - 1}\nmessage {i}" if i else "message 0") for i in range(40)]
    rows = conversations(spark.createDataFrame(texts, "message_id long, text string")).collect()
    assert all((r.conversation_id, r.depth) == (0, r.message_id) for r in rows) and len(rows) == 40


def test_common_messages_are_answered_in_their_own_conversation(spark):
    # Messages made up for the test; quotes stop at two levels.
    turns = ["Hello", "Thanks", "Welcome", "Thanks", "Bye"]
    texts = []
    for talk in range(400):
        said = turns if talk % 2 else [f"Topic {talk}", *turns]
        texts += [(talk * 10 + i, "\n".join([*(f"> > {t}" for t in said[max(0, i - 2):max(0, i - 1)]),
                                             *(f"> {t}" for t in said[max(0, i - 1):i]), said[i]])) for i in range(len(said))]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = conversations(spark.createDataFrame(texts, "message_id long, text string")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(rows) == len(texts)
    assert all((r.conversation_id, r.depth) == (r.message_id // 10 * 10, r.message_id % 10) for r in rows)


def test_what_is_quoted_above_tells_equal_messages_apart(spark):
    # Messages made up for the test; two conversations at the same time.
    texts = [(1, "Tea?"), (2, "Coffee?"), (3, "> Tea?\nYes"), (4, "> Coffee?\nYes"), (5, "Yes"), (6, "> > Tea?\n> Yes\nGood"),
             (7, "> > Coffee?\n> Yes\nFine"), (8, "> Coffee?\nYes"), (9, "> Yes\nTo what?")]
    rows = conversations(spark.createDataFrame(texts, "message_id long, text string")).collect()
    assert {r.message_id: r.reply_to for r in rows} == {1: None, 2: None, 3: 1, 4: 2, 5: None, 6: 3, 7: 4, 8: 2, 9: 5}
