"""Formatted chats read back exactly; license phrases match a plain search."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewlake.llm.chat import (CONTROL, chat_template, conversation_digests, escape, format_conversations,
                                 read_back, render, unescape)
from reviewlake.llm.licenses import build_rules, detect, license_report, scan_licenses

texts = st.lists(st.sampled_from([*CONTROL, "<", "\\", "[", "|im_end|>", "\n", "a", "é"]), max_size=8).map("".join)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "", "odd\n<role>"]), texts), max_size=5))
def test_any_conversation_reads_back(turns):
    formatted, spans = render(turns, chat_template)
    assert read_back(formatted) == turns
    assert [unescape(formatted[a:z]) for a, z in spans] == [text for _, text in turns]
    assert not any(c in escape(text) for _, text in turns for c in CONTROL)


def test_a_template_that_rewrites_history_is_detected():
    def last_only(turns):
        return "".join(f"[{role}]" + (text if n == len(turns) - 1 else "...") for n, (role, text) in enumerate(turns))

    assert render([("user", "a"), ("assistant", "b")], last_only).spans is None


def test_odd_conversations(spark):
    # Made up for the test: null role, text and turn, a repeated row, and an unused column.
    rows = [(1, 1, "assistant", "yes", 0), (1, 0, "user", None, 0), (1, None, None, "first", 0),
            (2, 0, "assistant", "x", 0), (2, 0, "assistant", "x", 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted int")
    formatted = format_conversations(turns)
    said = {r.conv_id: read_back(r.formatted) for r in formatted.collect()}
    assert said == {1: [("", "first"), ("user", ""), ("assistant", "yes")], 2: [("assistant", "x")] * 2}
    assert {r.conv_id: (r.n_turns, r.loss_chars) for r in conversation_digests(formatted).collect()} == {
        1: (3, 3), 2: (2, 2)}
    assert format_conversations(turns.where("false")).count() == 0


@pytest.mark.parametrize("text,labels", [
    ("Released under the MIT License.", "mit"), ("SPDX-License-Identifier: GPL-3.0-only", "gpl-3"),
    ("CC BY-NC-SA 4.0 license", "cc-by-nc,cc-by-nc-sa"), ("Lizenz? permit me", ""), (None, ""),
    ("All rights reserved.", "all-rights-reserved"), ("released under Apache 2.0", "apache-2"),
    ("available under LGPL 2.1", "lgpl-2.1"), ("licenced under MIT", "mit"), ("distributed under GPLv2", "gpl-2")])
def test_license_labels(spark, text, labels):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    r = license_report(scan_licenses(docs)).first()
    assert r.labels == labels and (r.score > 0) == bool(labels)


@settings(max_examples=5, deadline=None)
@given(st.data())
def test_every_license_rule_fires_on_its_match_alone(data):
    for rule in build_rules():
        match = data.draw(st.from_regex(rule.pattern.pattern.replace(b"(?= )", b" "), fullmatch=True))
        assert rule.label in {d.label for d in detect(match, [rule])}, match


def test_license_places_in_odd_documents(odd_docs, no_docs):
    rows = {r.doc_id: r for r in license_report(scan_licenses(odd_docs)).collect()}
    assert len(rows) == odd_docs.count() and rows[9].n_words == 30_001 and rows[3].n_words == 0
    r = rows[11]
    assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (9, 2, 0, 4, "apache-2,mit")
    assert license_report(scan_licenses(no_docs)).count() == 0
