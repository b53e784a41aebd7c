"""Rating models: training, tuning, evaluation and recommendation. All modules expect valid ratings."""
