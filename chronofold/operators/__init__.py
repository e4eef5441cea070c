"""The modelling operators, one module per pattern:

    cumulative  cumulative dimensions (steps, backfills, history helpers)
    scd         type-2 slowly changing dimensions
    graph       property-graph vertices and edges
    facts       deduplicated fact tables and their reports
    activity    date lists and activity bitmaps
    metrics     dense monthly metric arrays
    checks      key and domain checks
"""
