"""Production settings for the corpus operators, shared by the named queries and the pipeline."""

from datetime import datetime

from stallhouse.llm.mixing import Mixture, cyclic_weights
from stallhouse.llm.url_rules import ALLOW, BLOCK

# Each URL rule is a (host, path, verdict) tuple.
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)

# Pages have no fetch timestamp, so all records use the crawl time.
CRAWL_TIME = datetime(2025, 7, 1)

MIXTURE = Mixture(cyclic_weights([5, 2, 1]), scale=1.5, max_rate=2.0, seed=42)

SHARDS = 16
SHUFFLE_SEED = 42
