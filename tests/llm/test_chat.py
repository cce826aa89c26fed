"""Chat formatting: logs fold into final messages, and any text survives the template."""

from hypothesis import given
from hypothesis import strategies as st

from threatlake.llm import chat

# All messages here are made up for the test.
PARTS = st.lists(st.sampled_from(["#", "##", "###", "\\", "</turn>", "<", "/", ": ", " ", "\n", "é", "ok"])).map("".join)


@given(st.lists(st.tuples(PARTS, PARTS)))
def test_formatted_turns_read_back(turns):
    formatted, _, _ = chat.render(turns)
    assert chat.read_back(formatted) == turns


def test_log_folds_into_final_messages(spark):
    log = [(1, 0, "a", "message", "user", "hi"), (1, 1, "b", "delta", "assistant", "wro"),
           (1, 2, "b", "delta", None, "ng"), (1, 3, "b", "regenerate", "assistant", None),
           (1, 4, "b", "delta", "assistant", "rig"), (1, 5, "b", "delta", "assistant", "ht"),
           (1, 6, "a", "edit", "user", "hello"), (2, None, None, None, None, None),
           (None, 0, None, "message", "user", "x"), (None, 0, None, "message", "user", "x")]
    frame = spark.createDataFrame(log, "conv_id bigint, seq bigint, message string, kind string, role string, text string")
    rows = {r.conv_id: r for r in chat.format_chats(frame).collect()}
    assert chat.read_back(rows[1].formatted) == [("user", "hello"), ("assistant", "right")]
    assert [rows[1].formatted[a:b] for a, b in zip(rows[1].loss_start, rows[1].loss_end)] == ["right"]
    assert chat.read_back(rows[2].formatted) == [("", "")]
    assert chat.read_back(rows[None].formatted) == [("user", "x")] * 2
    assert chat.format_chats(frame.limit(0)).count() == 0


def test_events_equal_but_for_their_kind_fold_alike_in_any_order(spark):
    log = [(1, 0, "a", kind, "user", "hi") for kind in ("edit", "delta")]
    schema = "conv_id bigint, seq bigint, message string, kind string, role string, text string"
    texts = {chat.format_chats(spark.createDataFrame(rows, schema)).first().formatted for rows in (log, log[::-1])}
    assert [chat.read_back(t) for t in texts] == [[("user", "hi")]]
