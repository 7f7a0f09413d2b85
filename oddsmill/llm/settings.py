"""Production settings shared by the predefined queries and the corpus pipeline."""

TOKENIZER_FILE = "piece_bpe_32k.model"

# Minimum scores at which a document is classified as high quality or as toxic.
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5

# Words per shingle, and the maximum Hamming distance between near duplicates.
SIMHASH_SHINGLE_WORDS = 3
SIMHASH_MAX_DISTANCE = 2
COSINE_THRESHOLD = 0.98

# Weights are assigned round-robin to the sorted sources. The total budget is 1.5 times the corpus
# word count, and no source is read for more than two epochs.
SOURCE_WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2

NUM_SHARDS = 8
# Words per shingle when identifying related documents to co-locate in one shard.
PASSAGE_WORDS = 5
