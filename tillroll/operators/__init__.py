"""DataFrame -> DataFrame operators: cleaning, reports, RFM, ranking, baskets, mining and recommendations."""
