"""Discrete-choice models: multinomial, nested and mixed logit.

``sets`` converts a table into choice situations, ``spec`` defines the model, ``fitting`` fits it
with one Spark pass per Newton step, and ``scoring``, ``shares`` and ``inference`` apply the fitted
model. The formulas follow Train (2009), *Discrete Choice Methods with Simulation*.
"""
