"""Model preparation, training and evaluation over the labelled table.

Every step is a Spark job: splits, scaling statistics, class weights, the
exact AUC and the classification report are aggregations; the network is
trained by data-parallel epochs over a stored, shuffled training set and
scored over Arrow batches, so no table passes through the driver.
"""
