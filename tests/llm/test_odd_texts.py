"""Cases at the edges of the text operators. Pages and texts are made up for the tests."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cartwheel.llm import decontamination, html_text, language_id, sentencepiece_codec

SCORES = html_text.scores_from([])


@pytest.mark.parametrize("page", [
    '<body class="single has-sidebar"><p>The article text</p></body>',
    '<body><div class="content with-sidebar"><p>The article text</p></div></body>',
    '<body><article class="post comments-open"><p>The article text</p></article></body>',
    '<body><article><p>The article text</p><p class="ad">Buy now</p></article></body>',
    '<body><article><p class=ad>Buy now<p>The article text</article></body>',
    '<body><article><p>The article text</p><ol><li class="comment">First!<ul><li>Second</ul>Third</li></ol></article></body>',
    '<body><article><ul><li class=comment>First!<li>The article text</ul></article></body>',
])
def test_parts_beside_the_text(page):
    assert html_text.main_text(page, SCORES) == "The article text"


def test_title_with_a_header_class():
    page = '<body><article><h1 class="page-header">A title</h1><p>The article text</p></article></body>'
    assert html_text.main_text(page, SCORES) == "A title\nThe article text"


def test_only_letters_have_a_language():
    assert not any(language_id.LETTER.search(c) for c in "²½①Ⅷ5_ ") and all(language_id.LETTER.search(c) for c in "aßЖ東")


def test_short_items_are_reported_not_searched(spark):
    docs = spark.createDataFrame([(1, "Yes, that is so."), (2, "How many legs does a spider have today?")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "Yes"), (2, "How many legs does a spider have today?")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.leaks(docs, benchmark).collect()] == [(2, 2)]
    assert [r.item_id for r in decontamination.unchecked(benchmark).collect()] == [1]
    assert decontamination.leaks(docs, benchmark.filter("item_id = 1")).count() == 0


def test_codec_remembers_within_bounds(model, monkeypatch):
    monkeypatch.setattr(sentencepiece_codec, "REMEMBERED", 2000)
    codec = sentencepiece_codec.Codec(model)
    for text in ["ends in a space ", " ", "  ", "x" * 5000, "many different words in here", "again many different words", "\n "]:
        ids, agrees = codec.encode_batch([text])
        want = codec.library.encode(text) + [codec.library.eos_id()]
        assert [int.from_bytes(ids[0][i : i + 4], "little") for i in range(0, len(ids[0]), 4)] == want and agrees == [True]
        assert codec.size <= 2000 + 40_000


def test_encoding_leaves_no_chunks_in_idle_workers(spark, model):
    encode, _ = sentencepiece_codec.codec_functions(model)
    texts = spark.range(0, 4000, 1, 8).select(F.concat_ws(" ", F.lit("word"), F.col("id")).alias("text"))
    assert texts.select(encode("text").alias("e")).filter("e.agrees AND size(e.ids) > 2").count() == 4000

    def remembered(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"chunks": [len(sentencepiece_codec._codec(model).seen)]})

    assert spark.range(0, 16, 1, 16).mapInArrow(remembered, "chunks long").agg(F.max("chunks")).first()[0] == 0
