"""Data-parallel training of many models at once.

A hyperparameter search fits hundreds of models, one per role, fold and candidate. Fitting them sequentially
would scan the data thousands of times. Instead, each pass over the partitioned rows updates all of them:
tasks compute partial aggregates (gradients, histograms), Spark sums them by model, and only the updated
parameters are broadcast back. The number of rows per task is bounded, however large a role is.

Any MLlib classifier can be included in the same searches, but is fitted separately (see ``own_families``).
"""
