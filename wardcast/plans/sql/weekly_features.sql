SELECT *, n_current - n_previous AS n_change FROM ${weekly_cells} WHERE n_previous IS NOT NULL AND n_next IS NOT NULL
