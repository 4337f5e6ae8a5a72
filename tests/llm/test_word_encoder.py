"""The remembered words' token ids are those of the whole text, on texts made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from tokenizers import Tokenizer

from closingbell.llm.packing import word_encoder
from closingbell.llm.queries import tokenizer_path

TEXTS = [
    None, "", " a  b\n\nc, d. ", "don't DON'T. it's, '!, ,! 12.5, 3% word.## WORD&&& x!", "É.## ÉCOLE ß. ẞ. ª, ². ÿ!? ciónes%%%",
    "J̌, x́, İ, İstanbul ΑΣ. ς 日本。 é. 😀! K Å", "\t a\x1cb\x85c d \x00. <|endoftext|>. a<|endoftext|>, <|ENDOFTEXT|>",
]


@pytest.mark.parametrize("remembered", [0, 5, 1000])
def test_words_encode_like_their_text(remembered):
    whole = Tokenizer.from_file(tokenizer_path())
    encode = word_encoder(tokenizer_path(), 2, remembered)
    for text, ids in zip(TEXTS * 2, encode(TEXTS * 2), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == [*whole.encode(text or "", add_special_tokens=False).ids, 2]
