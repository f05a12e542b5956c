"""marketlens: online-marketplace analytics and review sentiment as Spark jobs.

Landed product, review and shop messages are decoded, cleaned, deduplicated and joined into
analysis tables; reports, n-gram counts, search exports and sentiment models (a word-list
rule and cross-validated TF-IDF classifiers) all run as Spark DataFrame jobs.
"""

__version__ = "0.1.0"
