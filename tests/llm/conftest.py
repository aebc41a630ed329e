import pytest

from lendmart.llm.queries import read_table
from lendmart.llm.vocabulary import Vocabulary, tokenizer_file


@pytest.fixture(scope="session")
def corpus(spark, data_dir):
    """A corpus of 1,000 generated documents, including duplicates, low-quality text and secrets."""
    return read_table(spark, data_dir)


@pytest.fixture(scope="session")
def corpus_rows(corpus):
    return sorted(map(tuple, corpus.select("doc_id", "text").collect()))


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.from_tiktoken(tokenizer_file("byte_bpe_50k.tiktoken"))
