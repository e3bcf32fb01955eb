"""Test that reply threads are reconstructed in order with quoted text removed.

All messages in this file are synthetic.
"""

import textwrap
from collections import defaultdict

from pyspark.sql import functions as F

from tests.llm.corpora import sort_rows, generate_sentence
from tillstar.llm.quotations import link_quoted_replies, build_transcripts

MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"


def quoted(text):
    return "On Monday, Ann wrote:\n" + "\n".join(
        f"> {line}" for line in text.split("\n")
    )


def generate_thread(rng, conv_id, size):
    """Return message rows with mixed quoting styles and the expected rows after linking."""
    bodies = [
        f"{generate_sentence(rng, 12)}. {generate_sentence(rng, 9)}?\n{generate_sentence(rng, 8)}."
        for _ in range(size)
    ]
    raw_texts = bodies[:1]
    parents = [None]
    replies = defaultdict(list)
    for turn in range(1, size):
        parent = rng.choice([0, turn - 1, rng.randrange(turn)])
        rewrapped = textwrap.fill(bodies[parent], 30).upper()
        quote_variants = [raw_texts[parent], rewrapped, bodies[parent].split(".")[0]]
        parts = [quoted(rng.choice(quote_variants)), bodies[turn]]
        raw_texts.append("\n\n".join(rng.sample(parts, 2)))
        parents.append(parent)
        replies[parent].append(turn)
    expected, stack = [], [(0, 0)]
    while stack:
        turn, depth = stack.pop()
        expected.append(
            (conv_id, len(expected), turn, "user", bodies[turn], parents[turn], depth)
        )
        stack += [(reply, depth + 1) for reply in reversed(replies[turn])]
    return [
        (conv_id, turn, "user", text) for turn, text in enumerate(raw_texts)
    ], expected


def test_links_replies_to_quoted_messages(frame, rng, either_scale):
    threads = [
        generate_thread(rng, *spec)
        for spec in [(1, 1), (2, 2), (3, 8), (None, 5), (5, 60)]
    ]
    messages_df = frame(MESSAGES_SCHEMA, *(row for rows, _ in threads for row in rows))
    conflicting_columns = {
        name: F.lit(name) for name in ("number", "parent", "blocks", "position")
    }
    result = link_quoted_replies(messages_df.withColumns(conflicting_columns)).collect()
    expected = [row for _, rows in threads for row in rows]
    assert sort_rows(row[:7] for row in result) == sort_rows(expected)
    assert all(row.linked == (row.turn > 0) for row in result)
    assert max(row.quote_depth for row in result) >= 2


def test_handles_edge_case_messages(frame):
    long_text = "\n".join(f"line {number} is long." for number in range(20_000))
    rows = [
        (1, None, None, None),
        *[(1, 0, "user", "Is 2 > 1?")] * 2,
        (1, 1, "a", long_text),
        (1, 1, "b", "> words from elsewhere\nSure."),
        (1, 2, "user", "> unknown\n> > is 2 > 1"),
        (1, 3, "user", f"{quoted(long_text)}\nRead."),
        (2, 0, "user", "> Sure.\n"),
    ]
    linked_df = link_quoted_replies(frame(MESSAGES_SCHEMA, *rows))
    assert sorted(map(tuple, linked_df.collect())) == [
        (1, 0, None, None, "", None, 0, False, 0),
        (1, 1, 0, "user", "Is 2 > 1?", None, 1, False, 0),
        (1, 2, 1, "a", long_text, 0, 2, False, 0),
        (1, 3, 1, "b", "Sure.", 1, 3, False, 1),
        (1, 4, 3, "user", "Read.", 1, 3, True, 1),
        (1, 5, 2, "user", "", 0, 2, True, 2),
        (2, 0, 0, "user", "", None, 0, False, 1),
    ]
    parts = sorted(build_transcripts(linked_df, messages_per_part=4).collect())
    assert [len(part.messages) for part in parts] == [4, 2, 1]
    assert parts[1].messages == [("user", "Read."), ("user", "")]


def test_empty_input_returns_no_rows(frame):
    assert link_quoted_replies(frame(MESSAGES_SCHEMA)).collect() == []
