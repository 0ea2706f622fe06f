"""textmod: Spark-native toxic-comment moderation analytics.

Clean and profile labelled comment corpora, draw reproducible samples and
splits, build TF-IDF features, train multi-label classifiers, tune thresholds,
score comments with context and irony rules, and compare models — all as
DataFrame-in, DataFrame-out operations that run on a Spark cluster."""
