"""DataFrame -> DataFrame operators of the refiner, the learner and the reports."""
