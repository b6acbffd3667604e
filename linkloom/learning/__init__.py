"""Models trained on the answer key and labeled mentions: rule weights, a link ranker, NIL and type classifiers."""
