import hashlib
import random

import pytest
import sentencepiece

from cardlens.llm import sentence_pieces
from cardlens.llm.queries import piece_model

TEXTS = ["", " ", "  a", " a ", "\n\n\t x", "▁", "▁▁a ▁", "日本語テキスト と English", "😀😀 a", "\x00a", "<s> </s> <unk> <0x41>", "a" * 300, "ab" * 200 + " " * 40 + "x"]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_proto=piece_model())


def texts():
    rng = random.Random(2)
    return TEXTS + ["".join(rng.choice(" \nabcdetheing.,ÉöéЖ日😀▁12") for _ in range(rng.randint(1, 60))) for _ in range(4000)]


def test_ids_and_text_equal_the_library(library):
    own = sentence_pieces.Encoder(sentence_pieces.Vocabulary(piece_model()), remembered=500)
    for text in texts():
        ids = library.encode(text)
        assert own.encode(text).tolist() == ids, text
        assert own.decode(ids) == library.decode(ids), text


def test_digests_of_odd_rows(odd_docs, no_docs, library):
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for row in sentence_pieces.check_round_trip(odd_docs, piece_model()).collect():
        ids = library.encode(row["row"]["text"] or "")
        assert tuple(row["found"]) == (len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids)))
    assert sentence_pieces.check_round_trip(no_docs, piece_model()).count() == 0


def test_other_models_are_refused():
    spec = sentence_pieces.sentencepiece_model_pb2.ModelProto()
    spec.ParseFromString(piece_model())
    spec.trainer_spec.model_type = 1
    with pytest.raises(ValueError, match="merge-type"):
        sentence_pieces.Vocabulary(spec.SerializeToString())
