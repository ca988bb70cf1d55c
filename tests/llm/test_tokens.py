import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from freshet.llm.corpus_folder import EOS_TOKEN_ID, load_vocabulary
from freshet.llm.tokens import CachingWordEncoder


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_punctuation_splitting_and_word_caching_preserve_token_ids(file):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    rng = random.Random(0)
    fragments = [*"aZsé×÷ÿΣ7,,..'!- \ń中", "'s", "<|endoftext|>"]
    encoder = CachingWordEncoder(load_vocabulary(path))
    tokenizer = Tokenizer.from_file(path)
    for n_texts in (1, 3000, 3000):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 12)))
            for _ in range(n_texts)
        ]
        reference_encodings = tokenizer.encode_batch(texts, add_special_tokens=False)
        expected = [
            token
            for encoding in reference_encodings
            for token in [*encoding.ids, EOS_TOKEN_ID]
        ]
        assert encoder.encode(pa.array(texts)).ids.tolist() == expected
