"""lendwise: loan-application analytics and modelling on Spark SQL and Spark ML.

The package profiles, cleans and audits tables of loan applications, tests which
applicant attributes relate to the outcome, trains and tunes a penalised logistic
regression, and scores new applications in batch or as a stream.  Every operator
takes and returns DataFrames; nothing creates its own session.
"""

__version__ = "0.1.0"
