import sys

import pyarrow as pa
import regex
import tiktoken

from lobbycard.llm.bpe import BytePairCodec
from lobbycard.llm.queries import MULTILINGUAL_VOCABULARY
from lobbycard.llm.tables import vocabulary_path
from lobbycard.llm.vocabularies import SPLIT_PATTERN, read_rank_file


def test_pre_tokenization_matches_tiktoken_for_all_assigned_characters():
    ranks = read_rank_file(vocabulary_path(MULTILINGUAL_VOCABULARY))
    reference = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    characters = "".join(map(chr, range(sys.maxunicode + 1)))
    # The apostrophe groups with "s" after a letter or digit, but attaches to a preceding symbol.
    texts = [
        f"{char}'s" for char in regex.findall(r"[^\p{Cn}\p{Co}\p{Cs}]", characters)
    ]
    actual = BytePairCodec(ranks).encode_texts(pa.array(texts)).to_pylist()
    assert not [
        text
        for text, ids in zip(texts, actual)
        if ids != reference.encode_ordinary(text)
    ]
