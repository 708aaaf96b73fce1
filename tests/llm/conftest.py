import os
import random

import pytest

COLUMNS = "doc_id long, text string, lang string, score double"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: nulls, empty, blank and very long texts, repeated rows, other columns."""
    random.seed(4)
    words = ["The", "sea", "was", "calm,", "and", "ships", "lay", "Über", "été", "still.", "日本", "at", "anchor"]
    prose = lambda n: " ".join(random.choice(words) for _ in range(n))
    texts = [None, "", "  \n\t ", "one", "Two words", "x" * 5000, prose(30_000), "a\x1cb <|endoftext|> it's ½"]
    texts += [prose(random.randint(1, 400)) for _ in range(40)]
    rows = [(i, text, "en", None) for i, text in enumerate(texts)]
    rows += [rows[9], rows[9], (None, "no id here", None, 1.0), (100, texts[10], None, None)]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.fixture(scope="session")
def vocabulary():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
