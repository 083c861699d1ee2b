"""reelhouse: a Spark-native film-catalogue pipeline.

Raw catalogue deliveries (CSV files whose cells hold JSON lists) are landed as
string Parquet (bronze), typed leniently and checked by quality rules (silver),
and reported on (gold).  Every step is a DataFrame -> DataFrame function built
from Spark built-ins, so Catalyst plans the whole job and it scales with the
cluster.
"""

__version__ = "0.1.0"
