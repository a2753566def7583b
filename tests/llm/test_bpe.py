"""Table-driven encoding against the tokenizers library, with a table that fills up."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from condoledger.llm import bpe
from condoledger.llm.queries import tokenizer_source


@pytest.mark.parametrize("states", [2, 50, bpe.STATES])
def test_words_are_encoded_alike_however_small_the_table(monkeypatch, states):
    monkeypatch.setattr(bpe, "STATES", states)
    automaton = bpe.Automaton(tokenizer_source())
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    draw = random.Random(states)
    letters = ["ab", "abcdefghijklmnopqrstuvwxyz", "einrst", "áéçãß漢字кий"]
    words = ["".join(draw.choices(draw.choice(letters), k=draw.randint(1, 40))) for _ in range(400)] + ["a" * 5000, "internationalisation", " the"]
    for word in words:
        ids = automaton.encode(word)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(word, add_special_tokens=False).ids
        assert automaton.decode(ids) == word
        assert len(automaton.last) <= max(states, 2)
