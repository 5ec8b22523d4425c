"""DataFrame-in, DataFrame-out operators.  None of them triggers a Spark action unless
its docstring says so."""
