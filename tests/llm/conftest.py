import os

import pytest


@pytest.fixture(scope="session")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def tables(data_dir, request):
    return os.path.join(data_dir, request.param)


#: Made-up texts for odd rows: null, empty, blank, one word, repeated, other scripts, and one long text.
ODD = [None, "", " \t\n", "word", "a b c d", "A B C D", "Ünï cödé 漢字 🎉 x", "la " * 400, "one two three four five six seven " * 3000]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts with columns whose names the operators also use inside."""
    rows = [(i, t, i, "x", 1) for i, t in enumerate(ODD + ODD[-2:])]
    return spark.createDataFrame(rows, "doc_id long, text string, id long, part string, component int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
