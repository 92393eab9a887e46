SELECT row_order, members, nets FROM registration_needs
