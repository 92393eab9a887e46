SELECT row_order, org_unit_name, facility FROM registration_needs
