SELECT * FROM (VALUES (1, 'signup'), (2, 'first_login'), (3, 'workspace_created'), (4, 'first_project'),
                      (5, 'invited_teammate')) AS stages (stage_index, stage)
