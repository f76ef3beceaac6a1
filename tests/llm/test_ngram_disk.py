"""Training must clean up its shuffle files to free disk space for scoring."""

from replaylake.llm.ngram_model import Layout, score_documents, train_ngram_model
from tests.support.shuffles import get_shuffle_file_sizes


def test_training_cleans_up_shuffle_files(spark):
    # Synthetic test data.
    docs = spark.createDataFrame(
        [(n, f"word{n % 7} and word{n % 5}") for n in range(40)],
        "key long, text string",
    )
    layout = Layout.of_corpus(docs, order=2, word_bits=8, words_per_task=50)
    files_before = get_shuffle_file_sizes(spark)
    model = train_ngram_model(docs, layout)
    assert not get_shuffle_file_sizes(spark).keys() - files_before.keys()
    assert score_documents(docs, model).count() == 40
