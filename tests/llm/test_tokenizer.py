"""Token ids of made-up texts against the tokenizers library."""

import os

from tokenizers import Tokenizer

from fieldpulse.llm.tokenizer import load

FOLDER = os.environ["TOKENIZER_DIR"]


def test_written_end_of_text_is_one_token():
    wanted = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    for text in ("", "one <|endoftext|> two", "é<|endoftext|><|endoftext|>\n x", "<|endoftext|", "a  b <|ENDOFTEXT|>"):
        assert load(FOLDER).ids(text).tolist() == wanted.encode(text, add_special_tokens=False).ids
    starts, ends = load(FOLDER).spans("é<|endoftext|>x")
    assert (starts.tolist(), ends.tolist()) == ([0, 1, 14], [1, 14, 15])
