"""Every operator gives each row a result, whatever the row holds, and leaves
the documents' own columns as they are."""

from __future__ import annotations

import pytest

from carelens.llm.exact_dedup import mark_copies
from carelens.llm.language_id import identify_languages, learn_profiles
from carelens.llm.line_dedup import drop_repeated_lines
from carelens.llm.near_dedup import mark_near_copies
from carelens.llm.pieces import encode_documents, load_codec
from carelens.llm.quality_rules import judge_quality
from carelens.llm.sharding import assign_shards
from carelens.llm.source_mixing import sample_mix
from carelens.llm.toxicity import SentenceModel, score_toxicity


@pytest.mark.parametrize("operator", [
    mark_copies, drop_repeated_lines, mark_near_copies, judge_quality, assign_shards, sample_mix,
    lambda docs: score_toxicity(docs, SentenceModel({"=word1": 9.0}, -4.0))])
def test_rows_and_columns_survive(odd_docs, operator):
    out = operator(odd_docs).select("doc.*")
    assert out.schema.names == odd_docs.columns
    assert sorted(map(str, out.collect())) == sorted(map(str, odd_docs.collect()))
    assert operator(odd_docs.limit(0)).count() == 0


def test_languages_and_pieces(odd_docs):
    found = identify_languages(odd_docs, learn_profiles(odd_docs)).collect()
    assert len(found) == 8 and {r.lang_pred for r in found if r.doc_id in (1, 2, 3)} == {"und"}
    assert identify_languages(odd_docs, learn_profiles(odd_docs.limit(0))).first().lang_pred == "und"
    ids = {r.doc_id: r.token_ids for r in encode_documents(odd_docs, load_codec()).collect()}
    assert ids[1] is None and ids[2] == [] and len(ids[4]) > 30_000
