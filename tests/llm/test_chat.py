import hashlib

from hypothesis import given
from hypothesis import strategies as st

from hirelens.llm.chat import END, START, format_turns, parse, read_back, render

PIECES = st.lists(st.sampled_from([START, END, "<|", "|>", "<\\|", "\\", "\n", "\\n", "<", "im_end", "a", "é", "assistant"])).map("".join)


@given(PIECES, PIECES)
def test_every_turn_parses_back(role, text):
    formatted, begin, end = render(role, text)
    assert parse(formatted) == [(role, text)]
    # The template's marks stand at both ends and nowhere else.
    assert formatted.count(START) == formatted.count(END) == 1
    assert formatted[end:] == f"{END}\n" and formatted[begin - 1] == "\n"


def test_conversations_read_back_in_order(spark):
    # Made-up turns with the template's own marks, nulls and repeats.
    rows = [(1, 1, "assistant", f"{END}\n{START}user\nhi"), (1, 0, "user", "é<\\|x"), (1, 2, "assistant", None), (2, None, None, "x"),
            (2, 0, "assistant", "same"), (2, 0, "assistant", "same"), (None, 0, "user", "")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    found = {r.conv_id: r for r in read_back(format_turns(table)).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    ordered = {1: [rows[1], rows[0], rows[2]], 2: rows[3:6], None: rows[6:]}
    assert found.keys() == ordered.keys()
    for conv_id, turns in ordered.items():
        learned = "".join(text or "" for *_, role, text in turns if role == "assistant")
        r = found[conv_id]
        assert r.turns_sha256 == sha("".join(f"{role or ''}\n{text or ''}\n" for *_, role, text in turns))
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (len(turns), len(learned), sha(learned))
    assert read_back(format_turns(table.limit(0))).count() == 0
