-- needs: transfusion_candidates
SELECT * EXCLUDE (oversized) FROM transfusion_candidates WHERE NOT oversized
