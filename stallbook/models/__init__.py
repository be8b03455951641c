"""Predictive models trained on warehouse data.

Each module with a persisted model has three functions. `examples` (`build_examples` in `category`)
returns rows with features and, where known, the label. `fit` trains a `PipelineModel` on a subset
of those rows, and the model can be saved and loaded as usual. `score` applies it to other rows.
"""
