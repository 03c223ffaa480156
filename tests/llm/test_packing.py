import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from fieldpulse.llm.packing import best_level, pack_documents, pack_tokens

FOLDER = os.environ["TOKENIZER_DIR"]


def test_pieces_give_back_every_document(spark):
    texts = ["one two  three", None, "", "é \n\n  x" * 50, "long text " * 3000, "it's <b>\t\t</b>"]
    rows = [(i, texts[i % len(texts)], i) for i in range(60)] + [(3, texts[3], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(3)
    pieces = pack_documents(docs, FOLDER, window=256).collect()
    encoder = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")

    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length > 0
        by_doc[p.doc_id].append((p.start, ids, p.doc_tokens))
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for i, text, _ in rows[:-1]:
        expected = encoder.encode(text or "", add_special_tokens=False).ids + [1]
        found = [t for _, ids, _ in sorted(by_doc[i]) for t in ids]
        assert {n for *_, n in by_doc[i]} == {len(expected)}
        assert found == expected if i != 3 else sorted(found) == sorted(expected * 2)
    for spans in by_sequence.values():
        spans.sort()
        ends = np.cumsum([n for _, n in spans])
        assert [at for at, _ in spans] == [0, *ends[:-1]]
        assert ends[-1] <= 256 and (ends[-1] == 256 or ends[-1] & (ends[-1] - 1) == 0)


def test_an_empty_table_packs_to_nothing(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), FOLDER).collect() == []


def test_best_level_keeps_the_sum_of_squares_smallest():
    rng = np.random.default_rng(5)
    for _ in range(300):
        counts = rng.integers(0, 4, 33) * (rng.random(33) < 0.4)
        counts[[0, 32]] = 0
        size = int(rng.integers(1, 32))

        def squares(level):
            after = counts.copy()
            after[level] -= bool(level)
            after[level + size] += 1
            return int((after[:32] ** 2).sum())

        fits = [h for h in range(33 - size) if h == 0 or counts[h]]
        assert squares(best_level(counts, size)) == min(map(squares, fits))


def test_few_documents_are_cut():
    rng = np.random.default_rng(6)
    sizes = rng.integers(1, 600, 5000)
    sequences = list(pack_tokens(((i, np.zeros(n, "<u4")) for i, n in enumerate(sizes)), 1024))
    assert sum(map(len, sequences)) < 1.05 * len(sizes)
