"""Token ids of words with signs behind them, against the tokenizer itself."""

from __future__ import annotations

import os

import pytest

from adlens.llm.curve_packing import WordIds


@pytest.fixture(scope="module")
def words():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return WordIds(file.read(), 2)


@pytest.mark.parametrize("text", ["TAKSİ.", "AİLESİ, İ", "é. Straße!", "ﬁ. ǅ, 漢字.", "x́. end... A-b,", "\n .", ""])
def test_ids_equal_those_of_the_tokenizer(words, text):
    assert words.encode([text])[0].tolist() == [*words.tokenizer.encode(text, add_special_tokens=False).ids, 2]
