import os
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from fieldpulse.llm.token_counts import assign_tokens, section_token_counts

FOLDER = os.environ["TOKENIZER_DIR"]


def test_line_counts_follow_the_offsets_of_the_whole_text(spark):
    texts = ["one\ntwo three\n\n\n  four é€😀\n", "", None, "\n", "no newline", "a \n \n b" * 40]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    found = section_token_counts(docs, FOLDER).collect()
    encoder = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    for i, text in enumerate(texts):
        lines = (text or "").splitlines(keepends=True) or [""]
        edges = np.concatenate([[0], np.cumsum([len(x) for x in lines])])
        expected = Counter()
        for start, end in encoder.encode(text or "", add_special_tokens=False).offsets:
            shared = [min(end, b) - max(start, a) for a, b in zip(edges, edges[1:])]
            expected[shared.index(max(shared))] += 1
        rows = sorted(r[1:5] for r in found if r.doc_id == i)
        assert rows == [(k, edges[k], edges[k + 1], expected[k]) for k in range(len(lines))]


def test_a_crossing_token_goes_to_the_section_with_most_of_it():
    starts = np.array([0, 4, 5, 10])
    owner, crossing = assign_tokens(np.array([0, 3, 8]), np.array([3, 8, 12]), starts)
    assert owner.tolist() == [0, 2, 2] and crossing.tolist() == [False, True, True]


def test_an_empty_table_gives_no_rows(spark):
    assert section_token_counts(spark.createDataFrame([], "doc_id long, text string"), FOLDER).collect() == []
