"""Model training and scoring.

Single fits that MLlib supports are delegated to it (``mllib``). The custom trainers exist for two
reasons. First, MLlib lacks some features: squared hinge loss, kernels, Bayesian ridge, leaf limits
and regularised neural networks. Second, a nested search runs 90 fits per model family, each of
which would scan the table separately; here they share every pass over the data.

All trainers follow the same pattern. Executors aggregate rows into statistics whose size depends
only on the model (gradients, moments or histograms), and the driver uses them to update the model.
"""
