"""chronofold: dimensional and fact data modelling on Spark DataFrames.

The library folds history into rows so that later queries read one snapshot:
cumulative dimensions, type-2 slowly changing dimensions, property graphs,
deduplicated fact tables, activity date lists and bitmaps, and dense monthly
metric arrays. Every operator is a DataFrame-in, DataFrame-out function built
from Spark's built-in expressions, so Catalyst plans, prunes and pushes down
the whole job.

Packages:
    functions   column expressions (tiers, flags, clock parsing, bitmaps)
    operators   the modelling operators, one module per pattern
    sources     typed readers and landing of raw feeds
    sinks       partition writes, upserts
    plans       join strategies, skew handling and file layout
    streaming   Structured Streaming maintenance of date lists and metrics
    jobs        end-to-end jobs over the league and web-log tables
"""

__version__ = "0.1.0"
