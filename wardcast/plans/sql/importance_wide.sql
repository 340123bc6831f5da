SELECT model_id, model_handle,
       ${number_at(explanation, '$.permutation_importance.Ward')} AS ward_score,
       ${number_at(explanation, '$.permutation_importance.Week')} AS week_score,
       ${number_at(explanation, '$.permutation_importance.Year')} AS year_score,
       ${number_at(explanation, '$.permutation_importance.N_change')} AS n_change_score,
       ${number_at(explanation, '$.permutation_importance.N_current')} AS n_current_score,
       ${number_at(explanation, '$.permutation_importance.Primary_Type')} AS primary_type_score
FROM (SELECT *, ${document_of(model_explanation)} AS explanation FROM model_catalog)
