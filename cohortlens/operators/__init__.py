"""DataFrame-to-DataFrame operators.

Operators build lazy plans. The exceptions materialize a small intermediate on
purpose and say so: the evaluation tallies and the iterations of the logit fits.
"""
