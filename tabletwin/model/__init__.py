"""The generative model: Gaussian copulas over empirical marginals, connected through foreign key links.

The method follows Patki, Wedge and Veeramachaneni (IEEE DSAA 2016). Fitting uses only counts, minima, maxima and
integer sums, so neither the model nor the rows sampled from it depend on how the input was partitioned.

``dependencies`` corrects the copula within a row. Structures that a copula can't represent, such as free text, time
series and composite or cyclic links, are removed before fitting and restored after sampling; see ``reshaping``.
"""
